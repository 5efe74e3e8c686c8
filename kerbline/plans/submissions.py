"""Reporting and retry jobs for submissions to the write service."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import utc_month
from kerbline.functions.json_text import parse_json_exactly
from kerbline.functions.sql import literal
from kerbline.operations import (
    ID_KEY,
    LIFECYCLE_OPERATIONS,
    UPDATE_OPERATIONS,
    validate_id_key,
    operation_key,
    format_yes_no,
)
from kerbline.operators.catalogue import DEFAULT_CATALOGUE_VERSION
from kerbline.operators.changesets import (
    DEFAULT_DOCUMENT_SIZE,
    build_documents_from_json,
    number_entries,
)
from kerbline.operators.frames import (
    first_per_key,
    summarise,
    with_column_evaluated_once,
)
from kerbline.operators.outcomes import (
    ENVIRONMENT,
    PRODUCTION,
    get_latest_responses,
    get_submission_outcomes,
    stage_succeeded,
    get_validation_verdicts,
)
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage
from kerbline.sinks.documents import publish_documents
from kerbline.sinks.outputs import JobOutput
from kerbline.sources.documents import (
    explode_document_entries,
    parse_documents,
    read_document_files,
)
from kerbline.sources.tables import read_table, read_tables


def changeset_document_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    documents: str | None = None,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Parse submitted documents into one row per entry.

    Documents that fail to parse are written to `unreadable`. If `documents` is set, saved
    documents are read from that directory instead of the submissions table.
    """
    if documents:
        raw_documents = read_document_files(spark, documents)
        inputs = [spark.read.text(documents, recursiveFileLookup=True)]
    else:
        inputs = [raw_documents := read_table(spark, data_dir, "submissions")]
    output = JobOutput(out_dir, "changeset_document_scan", inputs, id_key=id_key)
    parsed = parse_documents(
        raw_documents.select("request_id", "document"), id_key
    ).selectExpr(
        "request_id", "content", "IF(content IS NULL, document, NULL) AS document"
    )
    parsed = stage(parsed).rows
    output.set_aside("unreadable", parsed.filter("content IS NULL").drop("content"))
    return explode_document_entries(parsed, "request_id")


def submission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's validation, registration and start status, and rejection reason."""
    submissions, responses = read_tables(
        spark, data_dir, "submissions", "submit_responses"
    )
    submission_metadata = submissions.selectExpr(
        "request_id",
        f"{ENVIRONMENT} AS environment",
        f"{format_yes_no('dryrun')} AS dryrun",
    )
    return get_submission_outcomes(submission_metadata, responses)


def submitted_edits_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latest edit started in production and its client, excluding dry runs."""
    submissions, responses = read_tables(
        spark, data_dir, "submissions", "submit_responses"
    )
    started_requests = get_latest_responses(responses, ["register", "start"]).filter(
        f"{stage_succeeded('register')} AND {stage_succeeded('start')}"
    )
    production_submissions = submissions.filter(
        f"NOT dryrun AND {ENVIRONMENT} = '{PRODUCTION}'"
    )
    edits = explode_document_entries(
        parse_documents(
            production_submissions.join(started_requests, "request_id", "left_semi")
        ),
        "request_id",
        "submitted_at",
        "client",
        operations=(*LIFECYCLE_OPERATIONS, *UPDATE_OPERATIONS),
    )
    latest_edits = summarise(
        edits.filter("object_id IS NOT NULL"),
        ["object_id"],
        n_submissions="count(DISTINCT request_id)",
        edit="max(struct(submitted_at, request_id, operation, pos, client, versjon))",
    )
    edit_cols = (
        f"edit.{field}" for field in ("request_id", "client", "operation", "versjon")
    )
    return latest_edits.select("object_id", "n_submissions", *edit_cols)


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by month, environment and reason.

    `share` is relative to all submissions with a validation result in that month and environment.
    """
    submissions, responses = read_tables(
        spark, data_dir, "submissions", "submit_responses"
    )
    validation_results = submissions.join(
        get_validation_verdicts(responses), "request_id"
    ).selectExpr(
        f"{utc_month('submitted_at')} AS month",
        f"{ENVIRONMENT} AS environment",
        "reason",
        "client",
    )
    group_keys = ["month", "environment"]
    counts = stage(
        summarise(
            validation_results,
            [*group_keys, "reason"],
            n="count(*)",
            n_clients="count(DISTINCT client)",
        )
    ).rows
    totals = summarise(counts, group_keys, n_judged="sum(n)")
    return skew_safe_join(
        counts.filter("reason IS NOT NULL"), totals, group_keys
    ).selectExpr(
        *group_keys, "reason", "n AS n_rejected", "n_clients", "n / n_judged AS share"
    )


def _submitted_entries(submissions: DataFrame, id_key: str) -> DataFrame:
    """Return each submitted entry's raw JSON, object id and version, excluding dry runs."""
    edit_operations = (*LIFECYCLE_OPERATIONS, *UPDATE_OPERATIONS)
    schema = ", ".join(
        f"{op.key}: struct<vegobjekter: array<string>>" for op in edit_operations
    )
    content_expr = parse_json_exactly("document", f"struct<{schema}>")
    operation_structs = (
        f"struct('{op.name}' operation, content.{op.key}.vegobjekter texts)"
        for op in edit_operations
    )
    submission_cols = ("request_id", "submitted_at", f"{ENVIRONMENT} AS environment")
    entries = (
        with_column_evaluated_once(
            submissions.filter("NOT dryrun"), "content", content_expr
        )
        .selectExpr(*submission_cols, f"inline(array({', '.join(operation_structs)}))")
        .selectExpr("* EXCEPT (texts)", "posexplode(texts) AS (pos, entry)")
    )
    entry_keys_expr = f"from_json(entry, '`{validate_id_key(id_key)}` long, versjon long, typeId long')"
    parsed_entries = with_column_evaluated_once(
        entries, "edit", entry_keys_expr
    ).selectExpr(
        *entries.columns,
        f"edit.`{id_key}` AS object_id",
        "edit.versjon",
        "edit.typeId AS type_id",
    )
    return parsed_entries.filter("object_id IS NOT NULL AND versjon IS NOT NULL")


def resubmission_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Build retry change sets for edits neither started nor superseded by a later submission.

    Edits rejected by the registry are written to `review` with the rejection reason. The rest are
    written unchanged to new documents, and the `sets` table maps each change set to its
    environment. Versions of the same object go to separate change sets, so that no set references
    an object twice. `id_key` is the JSON key of the object id in both the submitted and the new
    entries.
    """
    tables = read_tables(spark, data_dir, "submissions", "submit_responses")
    submissions, responses = tables
    document_options = {
        "version": catalogue_version,
        "size": document_size,
        "id_key": id_key,
    }
    output = JobOutput(out_dir, "resubmission_changesets", tables, **document_options)
    edits = stage(_submitted_entries(submissions, id_key)).rows
    object_keys = ["environment", "object_id"]
    latest_requests = summarise(
        edits,
        object_keys,
        request_id="max(struct(submitted_at, request_id)).request_id",
    )
    started_requests = get_latest_responses(responses, ["register", "start"]).filter(
        f"{stage_succeeded('register')} AND {stage_succeeded('start')}"
    )
    unstarted_edits = edits.join(
        latest_requests.join(started_requests, "request_id", "left_anti"),
        [*object_keys, "request_id"],
    )
    deduplicated_edits = first_per_key(
        unstarted_edits, [*object_keys, "operation", "versjon"], "pos"
    )
    rejection_reasons = get_validation_verdicts(responses).select(
        "request_id", "reason"
    )
    outstanding = output.table(
        "outstanding", deduplicated_edits.join(rejection_reasons, "request_id", "left")
    )
    output.set_aside("review", outstanding.filter("reason IS NOT NULL"))

    version_rank = "row_number() OVER (PARTITION BY environment, object_id, operation ORDER BY versjon)"
    retry_entries = outstanding.filter("reason IS NULL").selectExpr(
        "* EXCEPT (pos)",
        f"xxhash64(environment, operation, string(type_id), {version_rank}) AS changeset_id",
        "object_id AS entry_id",
        f"{literal(catalogue_version)} AS datakatalogversjon",
    )
    change_sets = retry_entries.select(
        "changeset_id", "environment", "operation", "type_id"
    ).distinct()
    output.table("sets", change_sets)
    edit_operations = (*LIFECYCLE_OPERATIONS, *UPDATE_OPERATIONS)
    publish_documents(
        output,
        build_documents_from_json(
            number_entries(retry_entries), edit_operations, document_size
        ),
    )
    return outstanding.selectExpr(
        *object_keys,
        f"{operation_key(edit_operations)} AS operation",
        "versjon",
        "request_id",
        "pos",
        "type_id",
        "IF(reason IS NULL, 'resend', 'review') AS action",
    )
