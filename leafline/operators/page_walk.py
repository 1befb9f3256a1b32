"""Traverse each crawl's pagination links through the fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import materialize, replace_materialized


def walk_pages(pages: DataFrame) -> DataFrame:
    """Return each crawl's reachable pages, numbered by ``step``, and its termination status.

    ``ending`` is set on the last page only: 'failed' if it is unreadable, 'end' if it has no next
    link, 'dangling' if the next page was never fetched and 'loop' if it was already visited.
    """
    links = materialize(_resolve_links(pages))
    steps = _assign_step_numbers(
        links.selectExpr("page_id", "next_page as jump", "step")
    )
    next_steps = steps.selectExpr("page_id as next_page", "step as next_step")
    visited = null_safe_join(
        links.drop("step").join(steps, "page_id"), next_steps, ["next_page"], "left"
    )
    return visited.selectExpr(
        "crawl_id",
        "int(step) as step",
        "page_id",
        "case when not is_readable then 'failed' when address is null then 'end'"
        " when next_page is null then 'dangling' when next_step <= step then 'loop' end as ending",
    )


def _resolve_links(pages: DataFrame) -> DataFrame:
    """Resolve each page's link to ``next_page`` and set ``step`` to 1 on each crawl's first page.

    Pages are deduplicated by crawl and request URL, keeping the earliest fetch.
    """
    earliest_fetch = F.min(
        F.struct("fetched_at", "page_id", "is_readable", "next_href")
    )
    unique_pages = (
        pages.groupBy("crawl_id", "request_url")
        .agg(earliest_fetch.alias("page"))
        .select("crawl_id", "request_url", "page.*")
    )
    unique_pages = materialize(unique_pages)
    start_pages = unique_pages.groupBy("crawl_id").agg(
        F.min(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    )
    sources = unique_pages.selectExpr(
        "crawl_id", "page_id", "is_readable", "nullif(next_href, '') as address"
    )
    targets = unique_pages.selectExpr(
        "crawl_id", "request_url as address", "page_id as next_page"
    )
    return null_safe_join(sources, targets, ["crawl_id", "address"], "left").join(
        start_pages.selectExpr("page_id", "1L as step"), "page_id", "left"
    )


def _assign_step_numbers(chain: DataFrame) -> DataFrame:
    """Assign a ``step`` to every page reachable from a start page, using pointer doubling.

    At the start of each iteration, ``jump`` points ``stride`` links ahead and the first ``stride``
    pages of each chain are numbered. Following their pointers numbers the next ``stride`` pages.
    A chain of n pages takes log2(n) iterations and is never collected into a single task.
    """
    stride = 1
    while not chain.filter(f"step = {stride}").isEmpty():
        reached = (
            chain.filter("step is not null and jump is not null")
            .groupBy(F.col("jump").alias("page_id"))
            .agg((F.min("step") + stride).alias("reached_at"))
        )
        next_jumps = chain.selectExpr("page_id as jump", "jump as double_jump")
        chain = replace_materialized(
            chain,
            null_safe_join(chain, next_jumps, ["jump"], "left")
            .join(reached, "page_id", "left")
            .selectExpr(
                "page_id", "double_jump as jump", "coalesce(step, reached_at) as step"
            ),
        )
        stride *= 2
    return chain.filter(F.isnotnull("step")).select("page_id", "step")
