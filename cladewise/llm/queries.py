"""Queries that run the operators with production settings on a folder of Parquet corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding). Queries return digests instead of texts and tokens so that runs can be compared.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    split,
)

from cladewise.errors import require
from cladewise.functions.text import or_empty
from cladewise.llm import (
    clustering,
    decontamination,
    language_id,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality_ranking,
    quality_rules,
    sharding,
    toxicity,
    warc,
)
from cladewise.llm.examples import is_held_out, sample_labelled_texts
from cladewise.llm.text import to_utf8_bytes
from cladewise.session import configure
from cladewise.storage import new_scratch_path

N_SHARDS = 40
# Per-record storage overhead for the id and length fields.
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each payload's size and digest."""
    warc_path = new_scratch_path(spark, "warc")
    warc.write_warc(
        read_corpus_table(spark, folder, "pages"), warc_path, datetime.now(UTC)
    )
    records_df = warc.read_warc(spark, warc_path).select(
        col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("size"),
        sha1("payload").alias("digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(records_df, "page_id", "size", "digest").selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.size, size) AS payload_bytes",
        "if(record_type = 'revisit', original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in ten or more documents and return line counts and text digests."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        "text",
        size(split(or_empty("text"), "\n")).cast("long").alias("n_lines"),
    )
    count_store = line_dedup.LineCountStore(spark, new_scratch_path(spark, "line-runs"))
    return line_dedup.dedup_corpus(docs, count_store, count_as="n_dropped").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(to_utf8_bytes("text"), 256).alias("kept_sha256"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding a 41st."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned_df = sharding.assign_shards(docs, N_SHARDS)
    return assigned_df.withColumn(
        "grown_shard", sharding.compute_shard(assigned_df, "doc_id", N_SHARDS + 1)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs, examples = _load_docs_and_examples(spark, folder, "toxic")
    return _to_predictions(
        toxicity.fit_toxicity(examples).score(docs), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker fitted on the training split."""
    docs, examples = _load_docs_and_examples(spark, folder, "quality")
    ranker = quality_ranking.fit_ranker(
        quality_ranking.preferences_from_labels(examples)
    )
    scores_df = quality_ranking.rank_documents(
        docs, ranker, examples, QUALITY_THRESHOLD
    )
    return _to_predictions(scores_df, QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity of at least 0.75 on 5-word shingles)."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return packing_manifest(
        read_corpus_table(spark, folder, "documents"), tokenizer_dir
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    return quality_rules.evaluate_documents(
        read_corpus_table(spark, folder, "documents")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best license match, if any, and the names of all matched licenses."""
    return licenses.scan_licenses(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_matches",
        "get(matches, 0).license AS license",
        "get(matches, 0).coverage AS coverage",
        "get(matches, 0).start AS match_start",
        "get(matches, 0).end AS match_end",
        "get(matches, 0).n_unaligned AS n_unaligned",
        "array_contains(matches.modified, true) AS modified",
        "array_join(array_sort(array_distinct(matches.license)), ' ') AS licenses",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.filter(~is_held_out()))
    predictions_df = language_id.identify_languages(docs, profiles)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "margin"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means (k=16, three iterations) on valid embeddings; return assignments and inertia."""
    vectors = clustering.quantise_embeddings(
        read_corpus_table(spark, folder, "embeddings")
    )
    result = clustering.cluster_vectors(vectors)
    centroid_str = array_join(col("centroid").cast("array<string>"), ",")
    centroids_df = result.centroids.select(
        "cluster",
        "cluster_inertia",
        lit(result.inertia).cast("long").alias("inertia"),
        sha2(centroid_str, 256).alias("centroid_sha256"),
    )
    joined_df = result.members.join(broadcast(centroids_df), "cluster")
    return joined_df.select(
        *result.members.columns, *centroids_df.drop("cluster").columns
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed document pieces, with each piece's token ids replaced by a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(
        bool(tokenizer_dir),
        f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
    )
    pieces_df = packing.pack_documents(
        docs, f"{tokenizer_dir}/{TOKENIZER_FILE}", END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _load_docs_and_examples(
    spark: SparkSession, folder: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    docs = read_corpus_table(spark, folder, "documents")
    train_labels_df = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return docs, sample_labelled_texts(docs, train_labels_df, label_col)


def _to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
