"""From raw documents to token ids for training, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null text is treated as empty until the mixing stage,
which drops documents with no words. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hotzones.llm.bpe import BytePairCodec, with_token_ids
from hotzones.llm.jaccard import drop_near_duplicates
from hotzones.llm.mixing import mix_sources, resample_documents
from hotzones.llm.queries import (
    RANKS_FILE,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
    weights_in_turn,
)
from hotzones.llm.secret_scan import collect_common_identifiers, mask_secrets
from hotzones.llm.tables import ScratchDir, materialize
from hotzones.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over 5-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`."""
    masked_df = mask_secrets(docs, collect_common_identifiers(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 2x) to match each source's target weight."""
    return resample_documents(
        docs, mix_sources(docs, weights_in_turn, budget=1.5, max_epochs=2)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, verifying that the encoding round-trips."""
    encoded_df = with_token_ids(
        docs, BytePairCodec.from_file(resolve_tokenizer_path(RANKS_FILE)), verify=True
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDir(spark, "stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.data_dir).write.parquet(arguments.output)
