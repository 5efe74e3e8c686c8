"""Reconstruct the state of paginated downloads from their logged responses.

The operators take deduplicated, parsed responses (see `sources.pages`) with a `source` column that
distinguishes downloads from different logs.
"""

from pyspark.sql import DataFrame

from kerbline.operators.frames import first_per_key, summarise, union
from kerbline.operators.graphs import breadth_first_search
from kerbline.operators.ordered import last_non_null_before, scan, total
from kerbline.operators.skew import has_large_group, skew_safe_join
from kerbline.scratch import stage
from kerbline.service import MAX_ATTEMPTS
from kerbline.sources.pages import PAGE_ERROR

DOWNLOAD_KEYS = ["source", "download_id"]
REQUEST_KEYS = [*DOWNLOAD_KEYS, "request_url"]


def _get_readable_pages(responses: DataFrame) -> DataFrame:
    return first_per_key(responses.filter("readable"), REQUEST_KEYS, "page_id")


def _get_first_requests(responses: DataFrame) -> DataFrame:
    return summarise(responses, DOWNLOAD_KEYS, link="min_by(request_url, page_id)")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first check that each response fails, or 'ok'."""
    first_readable_ids = summarise(
        responses.filter("readable"), REQUEST_KEYS, first_readable="min(page_id)"
    )
    verdict = f"""coalesce({PAGE_ERROR}, CASE
        WHEN page_id > first_readable THEN 'refetch'
        WHEN returnert <= 0 THEN 'empty'
        WHEN returnert != n_elements THEN 'miscount'
        WHEN terminal THEN 'terminal'
        ELSE 'ok' END)"""
    return skew_safe_join(
        responses, first_readable_ids, REQUEST_KEYS, "left"
    ).selectExpr(*responses.columns, f"{verdict} AS verdict")


def compute_progress(responses: DataFrame, split: bool | None = None) -> DataFrame:
    """Return the non-empty pages with a running page_no and total_fetched per download."""
    running_totals = scan(
        _get_readable_pages(responses)
        .filter("returnert > 0")
        .select(*DOWNLOAD_KEYS, "page_id", "returnert"),
        DOWNLOAD_KEYS,
        ["page_id"],
        split=split,
        page_no=total(),
        total_fetched=total("returnert"),
    )
    return running_totals.selectExpr(
        "source",
        "page_id",
        "download_id",
        "int(page_no) AS page_no",
        "returnert",
        "total_fetched",
    )


def find_missing_pages(responses: DataFrame) -> DataFrame:
    """Return each download's start and next-page URLs with no readable page, and their retry state."""
    pages_with_next = _get_readable_pages(responses).filter(
        "returnert > 0 AND next_url IS NOT NULL"
    )
    links = union(
        [
            _get_first_requests(responses),
            pages_with_next.selectExpr(*DOWNLOAD_KEYS, "next_url AS link"),
        ]
    )
    expected = links.selectExpr(*DOWNLOAD_KEYS, "link AS url", "true AS wanted")
    attempted = responses.selectExpr(
        *DOWNLOAD_KEYS, "request_url AS url", "page_id", "status", "readable"
    )
    per_url = summarise(
        union([expected, attempted]),
        [*DOWNLOAD_KEYS, "url"],
        lacking="bool_or(wanted) AND count_if(readable) = 0",
        attempts="int(count(page_id))",
        last_status="max_by(status, page_id)",
    )
    missing = per_url.filter("lacking").drop("lacking")
    return missing.selectExpr("*", f"attempts >= {MAX_ATTEMPTS} AS gave_up")


def follow_pagination(responses: DataFrame, split: bool | None = None) -> DataFrame:
    """Follow each download's links from its first request and return its totals and stop reason."""
    return summarise_pagination(get_visited_pages(responses, split))


def summarise_pagination(visited_pages: DataFrame) -> DataFrame:
    """Aggregate the output of `get_visited_pages` into totals and a stop reason per download."""
    # Emit two rows per page: one for the page itself and one for the visit to the URL it links to.
    stack_expr = """stack(2,
        request_url, page_id, returnert, n_elements, link, NULL,
        link, NULL, NULL, NULL, NULL, link
    ) AS (request_url, page_id, returnert, n_elements, link, arrival)"""
    url_events = visited_pages.selectExpr(*DOWNLOAD_KEYS, stack_expr)
    per_url = summarise(
        url_events.filter("page_id IS NOT NULL OR arrival IS NOT NULL"),
        REQUEST_KEYS,
        kept="count(link)",
        elements="sum(IF(link IS NULL, 0, n_elements))",
        fetched="sum(greatest(returnert, 0))",
        stop="""CASE WHEN count(arrival) > 1 THEN 'loop'
                     WHEN count(page_id) = 0 THEN 'missing'
                     WHEN max(returnert) <= 0 THEN 'empty'
                     WHEN count(link) = 0 THEN 'terminal' END""",
    )
    return summarise(
        per_url,
        DOWNLOAD_KEYS,
        pages_kept="sum(kept)",
        elements_kept="sum(elements)",
        fetched="sum(fetched)",
        stop_reason="max(stop)",
        stop_url="max(IF(stop IS NULL, NULL, request_url))",
        success="sum(kept) > 0",
    )


def get_visited_pages(responses: DataFrame, split: bool | None) -> DataFrame:
    """Return a start row per download, plus each reachable page and the `link` followed from it.

    Pages are nearly always logged in link order, so a single scan resolves the in-order prefix of
    a chain, whatever its length. Breadth-first search runs only from the first out-of-order link.
    To recover a chain's order, sort by the search `depth` (nulls first) and then by `page_id`.
    """
    if split is None:
        # Check for skew here, because doing so in `scan` would deduplicate the pages a second time.
        split = has_large_group(responses, DOWNLOAD_KEYS)
    pages = _get_readable_pages(responses).selectExpr(
        *REQUEST_KEYS,
        "page_id",
        "returnert",
        "n_elements",
        "IF(returnert > 0 AND NOT terminal, next_url, NULL) AS link",
    )
    scanned = scan(
        union([pages, _get_first_requests(responses)]),
        DOWNLOAD_KEYS,
        ["page_id"],
        split=split,
        before=last_non_null_before("struct(link)"),
        breaks=total("IF(before.link <=> request_url, 0, 1)"),
    )
    chains = stage(scanned.selectExpr(*pages.columns, "breaks = 0 AS in_order")).rows
    ordered_prefix = chains.filter("in_order")
    remaining = chains.filter("NOT in_order")

    def node_key(url_col: str) -> str:
        return f"struct(source, download_id, {url_col} AS request_url)"

    link_targets = ordered_prefix.selectExpr(*DOWNLOAD_KEYS, "link AS request_url")
    seeds = remaining.join(link_targets, REQUEST_KEYS, "left_semi").selectExpr(
        f"{node_key('request_url')} AS node"
    )
    edges = remaining.filter("link IS NOT NULL").selectExpr(
        f"{node_key('request_url')} AS src", f"{node_key('link')} AS dst"
    )
    reachable = breadth_first_search(edges, seeds).select("node.*", "depth")
    return union([ordered_prefix, remaining.join(reachable, REQUEST_KEYS)])
