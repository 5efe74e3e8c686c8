"""File sink for change-set documents."""

from pyspark.sql import DataFrame

from kerbline.sinks.outputs import JobOutput

_DOCUMENT_KEYS = ("changeset_id", "doc_no")
# The text writer always uses the .txt extension. The CSV writer accepts a custom extension, and
# writes documents verbatim when the separator is a character that can't appear in JSON.
_RAW_TEXT_OPTIONS = {"sep": "\x1f", "escapeQuotes": False}


def publish_documents(
    output: JobOutput, documents_df: DataFrame, file_per_document: bool = False
) -> DataFrame:
    """Publish documents as the `documents` table and as UTF-8 files, and return the table.

    The `documents.json` directory contains `.jsonl` files with one ready-to-send document per line.
    Reading them in file name order yields documents sorted by change set and document number. With
    `file_per_document`, each document is instead a `.json` file under `changeset_id=N/doc_no=M`,
    which is convenient for manual submission but doesn't scale to millions of change sets.
    """
    published_df = output.table("documents", documents_df)
    partition_cols = _DOCUMENT_KEYS if file_per_document else ()
    sorted_df = published_df.orderBy(*_DOCUMENT_KEYS).select(
        *partition_cols, "document"
    )
    writer = sorted_df.write.options(
        **_RAW_TEXT_OPTIONS, extension="json" if partition_cols else "jsonl"
    )
    output.publish("documents.json", writer.partitionBy(*partition_cols).csv)
    return published_df
