"""Ready jobs over a folder of input tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import personal_data, secret_scan
from ledgerlake.llm.bpe import decode_documents, encode_documents
from ledgerlake.llm.embeddings import near_vectors
from ledgerlake.llm.fingerprints import fingerprint_edits
from ledgerlake.llm.frames import table
from ledgerlake.llm.merkle import folded, proofs, row_hash
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import packed_matrix, packed_pieces
from ledgerlake.llm.repeats import without_repeats
from ledgerlake.llm.search import ranked_search
from ledgerlake.llm.tokens import tokenizer_path
from ledgerlake.llm.toxicity import toxicity_scores
from ledgerlake.llm.url_rules import judge_urls

# Host, path and verdict of the rules that pages are judged by.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(_of_kinds(spans, (k,))).cast("long").alias(f"n_{k}") for k in kinds]


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return fingerprint_edits(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and places of the known shapes, and all spans."""
    found = secret_scan.secret_spans(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *_counts("base", ("assign", "access", "hex")),
                        F.sha2(secret_scan.printed(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.printed(F.concat("base", "entropy")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by the block and allow rules."""
    rules = spark.sql("SELECT * FROM VALUES {} AS rules(host, path, verdict)".format(
        ", ".join(str(r) for r in URL_RULES)))
    return judge_urls(table(spark, tables_dir, "pages"), rules)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and places of the four base kinds, and all spans."""
    found = personal_data.personal_spans(table(spark, tables_dir, "documents"))
    base = _of_kinds("spans", personal_data.BASE_KINDS)
    return found.select("doc_id", *_counts("spans", personal_data.BASE_KINDS),
                        F.sha2(personal_data.printed(base), 256).alias("base_sha256"),
                        personal_data.printed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group that is kept."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids with segment lengths and positions."""
    return packed_matrix(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), 50256)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return packed_pieces(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), False, 1)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = encode_documents(table(spark, tables_dir, "documents"), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_documents(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the one of each group that is kept."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one hash tree, and whether its proof holds after half of them lost their line breaks."""
    docs = table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", row_hash(*fields, F.col("text")).alias("leaf"),
                         row_hash(*fields, altered).alias("found"))
    siblings = F.array_join(F.transform("path", lambda s: F.lower(F.hex(F.concat(s["left"], s["right"])))), "")
    return (proofs(leaves, "source", ["doc_id"])
            .select("doc_id", "leaf", folded(F.col("leaf"), F.slice("path", F.lit(1), F.col("height"))).alias("subroot"), "root",
                    F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 20 words and more that stand in an earlier one."""
    return without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
