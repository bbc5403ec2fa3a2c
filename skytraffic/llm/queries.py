"""The corpus operators applied to the tables of one folder.

Every function takes (spark, data_dir) and returns a DataFrame with one row
per row of `documents` (or `pages`). Long results such as token ids or spans
are condensed to counts and digests, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytraffic.llm import (bpe, contamination, filter_audit, language, licenses, merkle, pii, secret_scan, simhash,
                            token_files, warc)
from skytraffic.session import landed, run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and the text that they decode to."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(documents).drop("text")
    return bpe.decode_tokens(encoded).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_languages(documents.where(~held_out))
    found = language.add_language(documents.select("doc_id", "text"), model, score="score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data of each fixed format in every document, and all
    spans; those that the tagger added have the prefix `possible_`."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.fit_tagger(documents))
    fixed = F.filter("pii", lambda s: ~s["learned"])

    def number(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    named = F.transform("pii", lambda s: s.withField(
        "kind", F.when(s["learned"], F.concat(F.lit("possible_"), s["kind"])).otherwise(s["kind"])))
    return found.select("doc_id", *map(number, pii.KINDS),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(named).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination.find_contamination(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), F.isnotnull)))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0))
                        .alias("longest_match"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back, one row per record."""
    records = warc.with_revisits(table(spark, data_dir, "pages"))
    paths = warc.write_archives(records, run_folder(spark, "archives"), date="2026-05-04T00:00:00Z")
    return warc.read_archives(spark, paths).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    files = token_files.write_token_files(table(spark, data_dir, "documents"), run_folder(spark, "tokens"))
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document; the score is the strength
    of its strongest wording."""
    found = licenses.find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["start"].cast("bigint"))
    base = F.transform("phrases", lambda p: p["label"])
    labels = F.transform("notices", lambda n: n["label"])

    def listed(values: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    strongest = F.array_max(F.transform("notices", lambda n: n["priority"])) / licenses.STRONGEST
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, labels)).alias("labels"), F.coalesce(strongest, F.lit(0.0)).alias("score"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and whether it still fits after the texts of
    some were put in lower case."""
    documents = table(spark, data_dir, "documents")
    others = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = merkle.leaf_digest(*others, "text")
    checked = F.when(changed, merkle.leaf_digest(*others, lower)).otherwise(leaf)
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), checked.alias("checked"))
    proven = merkle.add_witnesses(landed(leaves, "leaves"), "leaf", tree="lang", order=["doc_id"])
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"),
                         merkle.root_of("checked").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def failed_filters(documents: DataFrame) -> DataFrame:
    """doc_id, source and a digest of the text, with the filters that the text
    fails as bits: A short, B repetitive, C shouting, D with symbols."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    n_words, capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [n_words < 50, 100 * F.size(F.array_distinct("words")) < 65 * n_words,
             100 * capitals > 5 * F.char_length("text"), F.col("text").rlike("[#$%&*|]")]
    bits = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", F.sha2("text", 256).alias("digest"), bits.alias("failed"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from every source, in each of their 120 orders.

    The fifth, E, removes texts that a document with a smaller id has already.
    Documents without an id are never smaller. Copies are counted per source
    before they are compared, so that a group of copies needn't fit in one task.
    """
    documents = failed_filters(table(spark, data_dir, "documents"))
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["digest", "part", "failed", "good", "toxic"]
    counted = documents.join(labels, "doc_id", "left").groupBy(*kinds, "doc_id").agg(F.count("*").alias("n"))
    copies = counted.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct(
        F.col("doc_id").isNull().alias("unknown"), "doc_id", F.col("n").alias("n"))).alias("first"))
    place = F.struct("first.unknown", "first.doc_id")
    is_first = place == F.min(place).over(Window.partitionBy("digest"))
    firsts = copies.withColumn("firsts", F.when(is_first, F.col("first.n")).otherwise(0))
    split = firsts.withColumn("at", F.explode(F.array(
        F.struct(F.col("failed").alias("failed"), F.col("firsts").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(16)).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")))))
    counts = split.select("part", "at.failed", "at.n", *(
        (F.coalesce(c, F.lit(0)) * F.col("at.n")).alias(c) for c in ("good", "toxic")))
    return filter_audit.audit_filters(counts, "ABCDE", marked=["good", "toxic"]).withColumnsRenamed(
        {"lost_good": "good_lost", "lost_toxic": "toxic_lost"})


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of secrets of each fixed format in every document, and all spans
    by their start."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.fit_parts(documents))
    fixed = F.filter("secrets", lambda s: s["kind"] != "novel")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    place = F.transform("secrets", lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"]), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", *map(number, secret_scan.KINDS), F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.array_sort(place)).alias("spans"))
