"""Submit change sets to the registry's write service.

The validate, register and start stages run as separate jobs, each reading the published response
log of the previous stage. A retried task may register a change set twice, but only the logged
registration is ever started, so no edit is applied twice. All requests for a submission share the
same request ID.
"""

import json
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql, literal
from kerbline.operations import format_yes_no
from kerbline.operators.frames import union
from kerbline.operators.outcomes import SUCCESS_STATUS, get_submission_outcomes
from kerbline.service import HTTP_OK, ServiceClient
from kerbline.sinks.outputs import JobOutput

# Write service endpoints and authentication realm.
LOGIN_PATH = "rest/v1/oidc/authenticate"
REGISTER_PATH = "rest/v3/endringssett"
VALIDATE_PATH = "rest/v3/endringssett/validator"
LOGIN_REALM = "EMPLOYEE"

_JSON_MEDIA_TYPE = "application/json"


def log_in(client: ServiceClient, username: str, password: str) -> str:
    """Authenticate and return a bearer token. Raise PermissionError if none is issued."""
    credentials = json.dumps(
        {"username": username, "password": password, "realm": LOGIN_REALM}
    )
    response = client.call(
        "POST",
        f"{client.url}/{LOGIN_PATH}",
        {"Content-Type": _JSON_MEDIA_TYPE},
        credentials,
    )
    if response.status == HTTP_OK:
        if token := ElementTree.fromstring(response.body).findtext(".//{*}idToken"):
            return token
    raise PermissionError(
        f"Logging in at {client.url} gave no token (status {response.status})"
    )


def submit(
    submissions: DataFrame,
    client: ServiceClient,
    token: str,
    dry_run_header: str,
    output: JobOutput,
) -> DataFrame:
    """Validate submissions (request_id, dryrun, document), then register and start the valid ones.

    Returns all responses in the `submit_responses` schema.
    """

    def post_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request_id, url, body, dry_run in batch.itertuples(index=False):
                headers = {
                    "Authorization": f"Bearer {token}",
                    "X-Request-ID": request_id,
                    "Accept": _JSON_MEDIA_TYPE,
                    "Content-Type": None if body is None else _JSON_MEDIA_TYPE,
                    dry_run_header: dry_run,
                }
                non_empty_headers = {
                    name: value for name, value in headers.items() if value
                }
                response = client.call("POST", url, non_empty_headers, body)
                yield pd.DataFrame(
                    [(request_id, response.status, response.body, response.micros)]
                )

    def run_stage(
        stage: str, df: DataFrame, url: Sql, body: Sql, dry_run: Sql = "NULL"
    ) -> DataFrame:
        requests = df.selectExpr(
            "request_id", url, f"string({body})", f"string({dry_run})"
        )
        responses = (
            requests.toDF("request_id", "url", "body", "dry_run")
            .repartition(client.connections, "request_id")
            .mapInPandas(
                post_requests, "request_id string, status int, body string, micros long"
            )
        )
        id_offset = list(SUCCESS_STATUS).index(stage) << 48
        response_log = responses.selectExpr(
            f"{id_offset}L + monotonically_increasing_id() AS response_id",
            "request_id",
            f"'{stage}' AS stage",
            "status",
            "body",
            "timestamp_micros(micros) AS received_at",
        )
        return output.table(f"stages/{stage}", response_log)

    validations = run_stage(
        "validate", submissions, literal(f"{client.url}/{VALIDATE_PATH}"), "document"
    )
    registrations = run_stage(
        "register",
        get_submission_outcomes(submissions, validations).where("validated"),
        literal(f"{client.url}/{REGISTER_PATH}"),
        "document",
        format_yes_no("dryrun"),
    )
    startable = get_submission_outcomes(
        submissions.select("request_id"), registrations
    ).where("start_url != ''")
    return union(
        [validations, registrations, run_stage("start", startable, "start_url", "NULL")]
    )
