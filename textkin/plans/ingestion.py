"""Document ingestion queries: folders, uploads, recorded messages and generated texts."""

from pyspark.sql import DataFrame, SparkSession

from textkin.jobs import folder_runs, ingestion
from textkin.jobs.store_run import publish_matches
from textkin.operators import revisions, uploads
from textkin.plans import inputs
from textkin.sources.folder import audit_files, load_lines, load_texts
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.sources.tables import read_table
from textkin.sources.topics import FolderTopic
from textkin.storage import checkpoint, create_temp_folder


def _read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_files")


def scan_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the input folder's text files, one row per file."""
    return load_texts(_read_raw_files(spark, folder)).select("filename", "text")


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the input folder's text files, one row per line."""
    return load_lines(_read_raw_files(spark, folder))


def folder_scan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load status and dropped byte count of each file in the input folder."""
    return audit_files(_read_raw_files(spark, folder))


def folder_near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the near-duplicate batch job on the input folder and return the pairs it wrote."""
    output_path = create_temp_folder(spark, "results")
    return folder_runs.find_near_duplicates(
        spark, _read_raw_files(spark, folder), output_path
    )


def folder_line_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the line similarity batch job on the input folder."""
    output_path = create_temp_folder(spark, "results")
    return folder_runs.find_similar_lines(
        spark, _read_raw_files(spark, folder), output_path
    )


def folder_import_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the input folder into the store and return every document with its outcome."""
    return ingestion.import_folder(
        _read_raw_files(spark, folder), inputs.create_corpus_store(spark, folder)
    )


def incremental_pairs_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Match the store, import the input folder, refresh the matches and report what changed."""
    store = inputs.create_corpus_store(spark, folder)
    index = PairIndex(spark, create_temp_folder(spark, "pairs"))
    output_path = create_temp_folder(spark, "results")
    publish_matches(store, index, output_path)
    changes = ingestion.refresh_pairs(_read_raw_files(spark, folder), store, index)
    publish_matches(store, index, output_path)
    return changes


def _run_upload_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "upload_requests")
    return ingestion.ingest_uploads(requests, create_temp_folder(spark, "ingested"))


def upload_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of every submitted document, as written by the ingest job."""
    items = _run_upload_ingestion(spark, folder)
    return items.select(
        "request_id", "item_no", "upload_mode", "status", "filename", "text"
    )


def upload_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the response to each upload request."""
    return uploads.build_responses(inputs.read_upload_items(spark, folder))


def sanitize_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved upload's original filename and the sanitized one it is stored under."""
    saved_uploads = uploads.saved(inputs.read_upload_items(spark, folder))
    return saved_uploads.select(
        "request_id", "item_no", "given_name", "filename", "name_generated"
    )


def upload_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all uploads into the store and return every document with its outcome."""
    items = checkpoint(inputs.read_upload_items(spark, folder))
    return ingestion.store_uploads(items, inputs.create_corpus_store(spark, folder))


def upload_publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Save the uploads, publish them to a JSON Lines folder topic, and return the messages."""
    topic = FolderTopic(create_temp_folder(spark, "topic"))
    messages = ingestion.publish_uploads(
        _run_upload_ingestion(spark, folder), topic
    ).messages
    return messages.select(
        "request_id", "item_no", "doc_id", "filename", "text", "stamp", "value"
    )


def parse_document_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the recorded messages, flagging malformed ones."""
    records = read_table(spark, folder, "doc_messages")
    decoded = ingestion.decode_messages(records, create_temp_folder(spark, "decoded"))
    return decoded.select("msg_offset", "status", "doc_id", "text")


def assign_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted messages, each with trimmed text, a document id and a filename."""
    return inputs.read_accepted_messages(spark, folder).drop("sent_at")


def revision_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message against the previous revision to distinguish edits from overwrites."""
    return revisions.compare_revisions(inputs.read_accepted_messages(spark, folder))


def generate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a new store with as many templated documents as the corpus has rows."""
    store = DocumentStore(spark, create_temp_folder(spark, "store"))
    return ingestion.generate(
        spark, inputs.corpus(spark, folder).count(), seed=42, store=store
    )
