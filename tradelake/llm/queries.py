"""Jobs over a folder of tables: each applies one operator to a whole table.

``tables_dir`` holds ``<name>.parquet`` for documents, labels, pages and embeddings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.alignment import align_tokenizers
from tradelake.llm.filter_audit import audit_filters
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.line_templates import drop_recurring_lines
from tradelake.llm.mixing import mix_sources
from tradelake.llm.near_duplicates import near_duplicates
from tradelake.llm.packing import pack_documents
from tradelake.llm.personal_data import find_personal_data
from tradelake.llm.quality import judge_quality
from tradelake.llm.token_files import read_token_files, write_token_files
from tradelake.llm.toxicity import toxicity, train_toxicity
from tradelake.llm.url_reputation import judge_pages
from tradelake.llm.vector_search import nearest_vectors
from tradelake.session import new_run_folder

#: Score from which a document counts as toxic in the report.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of the training to measure it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = toxicity(spark, *train_toxicity(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), judged("text", "lang").alias("of"))
    return scored.select(
        "doc_id", "held_out", "of.score", (F.col("of.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "of.toxic"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules, else by the reputation of its host."""
    return judge_pages(_table(spark, tables_dir, "pages"))


def documents_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it keeps to the limits of its language and source."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose pairs of words are the same to four fifths."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report what the files hold."""
    path = new_run_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language in every order, and each filter's fair share."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return align_tokenizers(_table(spark, tables_dir, "documents"))
