"""Queries that apply the operators to full tables in a data directory, using production parameters.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `pages` (page_id, url, html). Tokenizer files are read from the directory set in TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.llm.alignment import count_pairs, score_alignments
from castline.llm.exact_duplicates import find_exact_duplicate_groups, without_spaces
from castline.llm.fuzzy_lines import dedup_lines
from castline.llm.mixing import MixConfig, mix_sources, count_sampled_words
from castline.llm.near_duplicates import find_near_duplicate_groups
from castline.llm.neighbours import VectorIndex
from castline.llm.packing import pack_documents, pack_pieces, tokenize_into_pieces
from castline.llm.personal_data import DISCOVERED_KIND, SEED_REGEXES, find_personal_data
from castline.llm.quality import evaluate_quality
from castline.llm.token_counts import BytePairEncoder, count_tokens
from castline.llm.token_links import TokenizerPair
from castline.llm.toxicity import fit_toxicity, score_toxicity
from castline.llm.url_filter import UrlRule, classify_urls

MIX_CONFIG = MixConfig(weights=(1, 2, 3), total_share=1.0, most_epochs=3)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1_024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
END_ID = 0

ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# One in HOLDOUT_INTERVAL documents is held out from training, and one in QUERY_INTERVAL vectors is used as a query.
HOLDOUT_INTERVAL = 5
QUERY_INTERVAL = 20

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _tokenizer_path(file_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@cache
def _load_encoder(file_name: str) -> BytePairEncoder:
    """Load an encoder. Cached because parsing the file takes far more memory than the resulting tables."""
    return BytePairEncoder(_tokenizer_path(file_name))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2 and 3."""
    return count_sampled_words(
        mix_sources(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr(f"coalesce(crc32(string(doc_id)) % {HOLDOUT_INTERVAL} = 0, true)")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, distances from its language reference, and `kept` flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), _load_encoder(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a hash of its seed spans, and all of its PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    seeds = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in SEED_REGEXES
        ),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into training sequences and return each piece's placement and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, _load_encoder(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return the `sequence_packing` columns, followed by each piece's `repeat` and token `ids`."""
    return pack_documents(
        docs, _load_encoder(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "repeat",
        "ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by inner product for each query vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_INTERVAL == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's links."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring whitespace), the id to keep, and the text hash."""
    docs = read_table(spark, data_dir, "documents")
    hashed = docs.select(
        "doc_id",
        "text",
        F.sha2(without_spaces(F.col("text")), 256).alias("text_sha256"),
    )
    return find_exact_duplicate_groups(hashed).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score the alignments by corpus frequency."""
    docs = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair(*map(_tokenizer_path, ALIGNED_TOKENIZERS))
    aligned = score_alignments(docs, tokenizers, count_pairs(docs, tokenizers))
    return aligned.selectExpr(
        "* EXCEPT (groups)", "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    )
