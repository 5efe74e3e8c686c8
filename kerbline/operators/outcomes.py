"""Derive submission outcomes from the write service's logged responses.

A submission is validated, registered and then started. Each stage's latest response determines
its outcome.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.json_text import parse_json
from kerbline.functions.lists import lookup_first
from kerbline.functions.sql import Sql, let, literal, literals
from kerbline.operators.frames import summarise

# HTTP status code that indicates success for each stage.
SUCCESS_STATUS = {"validate": 200, "register": 201, "start": 202}
# Progress value of an accepted validation, and the default reason for a rejection without one.
ACCEPTED_STATUS = "UTFØRT"
NO_REASON = "Ingen avvist årsak"
# The service's environments. Unrecognized names default to production.
PRODUCTION = "prod"
ENVIRONMENTS = (PRODUCTION, "test", "stm", "utv")

ENVIRONMENT = (
    f"IF(environment IN ({literals(ENVIRONMENTS)}), environment, '{PRODUCTION}')"
)

_VALIDATION_BODY_SCHEMA = "struct<fremdrift: string, `avvistårsak`: string>"
_REGISTRATION_BODY_SCHEMA = "array<struct<rel: string, src: string>>"


def get_latest_responses(
    responses: DataFrame, stages: Sequence[str] = tuple(SUCCESS_STATUS)
) -> DataFrame:
    """Return the latest response (status and body) per `request_id`, with one column per stage."""
    response_struct = "struct(received_at, response_id, status, body)"
    latest_by_stage = {
        stage: f"max({response_struct}) FILTER (WHERE stage = '{stage}')"
        for stage in stages
    }
    return summarise(
        responses.filter(f"stage IN ({literals(stages)})"),
        ["request_id"],
        **latest_by_stage,
    )


def stage_succeeded(stage: str) -> Sql:
    """Check whether the stage's `get_latest_responses` column has a success status; never null."""
    return f"({stage}.status <=> {SUCCESS_STATUS[stage]})"


def rejection_reason(body: Sql) -> Sql:
    """Extract the rejection reason from a validation body; null if the change set was accepted."""
    reason = f"coalesce(_verdict.`avvistårsak`, {literal(NO_REASON)})"
    return let(
        "_verdict",
        parse_json(body, _VALIDATION_BODY_SCHEMA),
        f"IF(_verdict.fremdrift = {literal(ACCEPTED_STATUS)}, NULL, {reason})",
    )


def start_link(body: Sql) -> Sql:
    """Extract the URL of the first start link from a registration body."""
    link = lookup_first("_links.rel", "'start'", "_links.src")
    return let("_links", parse_json(body, _REGISTRATION_BODY_SCHEMA), link)


def get_validation_verdicts(responses: DataFrame) -> DataFrame:
    """Return `request_id` and rejection `reason` per completed validation; null means accepted."""
    completed = get_latest_responses(responses, ["validate"]).filter(
        stage_succeeded("validate")
    )
    return completed.selectExpr(
        "request_id", f"{rejection_reason('validate.body')} AS reason"
    )


def get_submission_outcomes(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return whether each submission was validated, registered and started."""
    with_responses = submissions.join(
        get_latest_responses(responses), "request_id", "left"
    ).selectExpr(
        "*",
        f"IF({stage_succeeded('validate')}, {rejection_reason('validate.body')}, NULL) AS reason",
        f"IF({stage_succeeded('register')}, {start_link('register.body')}, NULL) AS start_url",
    )
    return with_responses.selectExpr(
        *submissions.columns,
        f"{stage_succeeded('validate')} AND reason IS NULL AS validated",
        "reason",
        f"{stage_succeeded('register')} AS registered",
        "start_url",
        f"coalesce(start_url != '', false) AND {stage_succeeded('start')} AS started",
    )
