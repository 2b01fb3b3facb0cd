"""Ready-made queries that apply the operators to a data folder's `documents`.

Each returns one row per document, with digests in place of long outputs, so that two runs are cheap
to compare. Where no model is involved, DuckDB SQL beside a query states its result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from hotzones.llm import quality
from hotzones.llm.batches import text_or_empty
from hotzones.llm.bpe import BytePairCodec, with_decoded, with_token_ids
from hotzones.llm.jaccard import find_similar_groups
from hotzones.llm.language import fit_language_model, with_language
from hotzones.llm.lattice import Pieces
from hotzones.llm.lm_scoring import score_documents
from hotzones.llm.mixing import Source, mix_sources
from hotzones.llm.secret_scan import KINDS, collect_common_identifiers, find_secrets
from hotzones.llm.substrings import remove_repeated_passages
from hotzones.llm.toxicity import THRESHOLD, fit_toxicity, with_toxicity
from hotzones.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, text, lang, source, n_chars)`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, quality, toxic)`, which cover some of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Locate a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def held_out(folds: int, fold: int) -> Column:
    """Tell whether a document is in one of some folds. That depends on its id alone."""
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def weights_in_turn(sources: Sequence[Source]) -> list[float]:
    """Give sorted sources the `SOURCE_WEIGHTS`, over and over."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by the default cascade of quality rules."""
    measures = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return quality.evaluate_quality(
        _read_texts(spark, data_dir), report=measures
    ).select(
        "doc_id",
        *(measure.__name__ for measure in measures),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix one and a half times the corpus by `weights_in_turn`, and tell what each text gives."""
    mix = mix_sources(
        read_documents(spark, data_dir), weights_in_turn, budget=1.5, max_epochs=2
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list every document's secrets, with a digest of those that the patterns find."""

    def listed(findings: Column) -> Column:
        labels = transform(
            findings, lambda one: concat_ws(":", one.kind, one.start, one.end)
        )
        return array_join(labels, ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    docs = _read_texts(spark, data_dir)
    return find_secrets(docs, collect_common_identifiers(docs)).select(
        "doc_id",
        *(size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        sha2(listed(of_kinds(*KINDS[:3])), 256).alias("base_sha256"),
        listed(col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the languages from two thirds of the documents, and predict them for all."""
    docs = read_documents(spark, data_dir)
    fold = held_out(3, 1)
    predicted = with_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~fold))
    )
    return predicted.select(
        "doc_id", fold, "lang_pred", col("lang_score").alias("score")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and digest both the ids and the decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANKS_FILE))
    encoded = with_token_ids(_read_texts(spark, data_dir), codec, packed=True).drop(
        "text"
    )
    return with_decoded(encoded, codec).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has, and digest the words that stay."""
    spaced = regexp_replace(text_or_empty(), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_passages(_read_texts(spark, data_dir), width=50).select(
        "doc_id", "n_words", "n_removed", sha2(trim(spaced), 256).alias("kept_sha256")
    )


PASSAGE_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt a subword model to nine tenths of the documents, and score all."""
    fold = held_out(10, 0)
    pieces = Pieces.from_file(resolve_tokenizer_path(PIECES_FILE))
    scores = score_documents(_read_texts(spark, data_dir), pieces, training=~fold)
    return scores.select("doc_id", fold, *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return find_similar_groups(_read_texts(spark, data_dir), width=3, threshold=0.9)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT doc_id, other_id
    FROM shared JOIN sizes USING (doc_id) JOIN sizes other(other_id, n_other) USING (other_id)
    WHERE 100 * common >= 90 * (n_shingles + n_other - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from the labels of two thirds of the documents, and score all."""
    docs = _read_texts(spark, data_dir)
    fold = held_out(3, 1)
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~fold))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return with_toxicity(docs, model, "score").select(
        "doc_id", fold, "score", predicted
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
