"""Extract the main text of web pages using the container paths most common on each host.

Each page scores its containers and votes for the generalised path of the highest-scoring one. Spark counts the votes
per host, then the pages are parsed again using their host's top paths. Extraction therefore follows the site template
even when a page's comments or teasers outscore its article. Votes are partially aggregated before the shuffle, and
adaptive query execution can split the join of paths to pages, so a host with a third of the pages causes no stragglers.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import checkpoint_to_table, unique_column_name
from footfall.llm.page import Container, Page
from footfall.llm.text import map_texts, sanitize_text
from footfall.operators.skew import lookup

# Fraction of a child's score propagated to its parent, so the parent only scores higher if it adds substantial text.
SCORE_DECAY = 0.8
LINK_TEXT_WEIGHT = 0.1
ARTICLE_BONUS = 2.0
CONTENT_BONUS = 1.2
BOILERPLATE_PENALTY = 0.05
# Minimum link count and link density at which a container's direct text is treated as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8
# A path ending in one of these tags with no class or id matches too broadly, so additional matches must reach this
# fraction of the best match's score.
NAMELESS_STEPS = {"div", "td"}
NAMELESS_SHARE = 0.2


def top_paths_by_host(
    pages: DataFrame,
    max_paths: int = 3,
    min_votes: int = 2,
    min_vote_ratio: float = 0.2,
) -> DataFrame:
    """Return each `host` with its top `paths`, ordered by descending vote count and then alphabetically.

    A host may use several templates, so up to `max_paths` paths are kept. Each needs at least `min_votes` votes and
    `min_vote_ratio` times the top path's votes. Every row with a host in its `url` and an article in its `html` counts
    as a vote, including duplicates.
    """

    def best_paths(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _best_container_path(_score_containers(Page(html)))
                for html in htmls.to_pylist()
            ],
            pa.string(),
        )

    host_pages = pages.select(_host().alias("host"), "html").filter(F.col("host") != "")
    # Rely on count to skip null paths, since a filter would parse the pages twice.
    votes = host_pages.select(
        "host", map_texts(best_paths, "string", "html").alias("path")
    )
    votes = (
        votes.groupBy("host", "path")
        .agg(F.count("path").alias("votes"))
        .filter(F.col("votes") >= min_votes)
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths = votes.withColumn("rank", rank).filter(F.col("rank") <= max_paths)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "votes", "path")))
    qualifying = F.filter(
        "ranked",
        lambda entry: entry["votes"] >= min_vote_ratio * F.col("ranked")[0]["votes"],
    )
    return (
        top_paths.groupBy("host")
        .agg(ranked.alias("ranked"))
        .select("host", qualifying["path"].alias("paths"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with the article extracted from each row's full `html`.

    `paths` defaults to `top_paths_by_host(pages)`. Text comes from the containers matching the first host path that
    yields any text on the page. If there is no such path, or the `url` is null or has no host, the page falls back to
    the path of its own highest-scoring container (the first, on ties). Nested boilerplate is removed, and a preceding
    title within the page's content area is included. Character references are decoded, blocks are joined in document
    order, and whitespace is collapsed to single spaces.

    HTML that is null, empty or has no article yields an empty string. Duplicate rows are kept and get identical
    results. Empty input gives empty output. Other columns are preserved, but an existing `text` column is overwritten.
    """

    def extract(htmls: pa.Array, path_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article(html.as_py(), p.as_py() or [])
                for html, p in zip(htmls, path_lists)
            ],
            pa.string(),
        )

    host = unique_column_name(pages, "host")
    top_paths = unique_column_name(pages, "paths")
    paths_df = (
        (checkpoint_to_table(top_paths_by_host(pages)) if paths is None else paths)
        .select("host", "paths")
        .toDF(host, top_paths)
    )
    joined = lookup(pages.withColumn(host, _host()), paths_df, [host], "left")
    return joined.withColumn(
        "text", F.arrow_udf(extract, "string")(sanitize_text("html"), top_paths)
    ).drop(host, top_paths)


def extract_article(html: str, top_paths: list[str]) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    scores = _score_containers(page)
    paths = _container_paths(scores)

    def extract_at_path(path: str | None) -> str:
        return _extract_text(
            page,
            _article_parts(
                {node: score for node, score in scores.items() if paths[node] == path}
            ),
        )

    return next(filter(None, map(extract_at_path, top_paths)), None) or extract_at_path(
        _best_container_path(scores)
    )


def _extract_text(page: Page, parts: list[Container]) -> str:
    """Return the title and text of the given containers, or an empty string if they have no text of their own."""
    if not parts:
        return ""

    # Map each article container to the boilerplate depth allowed for its text: that inherited from outside the article.
    depths = {part: part.marks for part in parts}
    for container in page.containers:
        if container.parent in depths:
            depths[container] = depths[container.parent]
    depths = {
        container: depth
        for container, depth in depths.items()
        if not _is_menu(container)
    }
    text_runs = [
        (text, block)
        for text, block, container, depth in page.texts
        if depths.get(container) == depth
    ]
    if not any(text.strip() for text, _ in text_runs):
        return ""
    if not any(container in depths for _, container in page.titles):
        text_runs = _find_preceding_title(page, parts[0], text_runs[0][1]) + text_runs
    blocks = (
        "".join(text for text, _ in block_runs)
        for _, block_runs in groupby(text_runs, key=lambda run: run[1])
    )
    return " ".join(" ".join(blocks).split())


def _article_parts(scores: dict[Container, float]) -> list[Container]:
    """Select the best container for a path and its continuations, excluding teasers and small unnamed fragments."""
    best_score = max(scores.values(), default=0)

    def is_continuation(container: Container) -> bool:
        is_fragment = (
            container.path[-1] in NAMELESS_STEPS
            and scores[container] < NAMELESS_SHARE * best_score
        )
        return not is_fragment and container.link_chars <= MENU_SHARE * container.chars

    return [
        container
        for container, score in scores.items()
        if score == best_score or is_continuation(container)
    ]


def _find_preceding_title(
    page: Page, part: Container, first_block: int
) -> list[tuple[str, int]]:
    """Return the text runs of the last title before the article, if both are inside the same content container."""
    title_block, title_container = next(
        (title for title in reversed(page.titles) if title[0] < first_block),
        (None, None),
    )
    if not any(
        node.says_content
        for node in set(_self_and_ancestors(title_container)).intersection(
            _self_and_ancestors(part)
        )
    ):
        return []
    return [
        (text, block)
        for text, block, _, depth in page.texts
        if block == title_block and depth == part.marks
    ]


def _self_and_ancestors(container: Container | None) -> Iterator[Container]:
    while container:
        yield container
        container = container.parent


def _score_containers(page: Page) -> dict[Container, float]:
    """Score candidate article containers by text length, down-weighting link text. Results are in document order.

    Containers inside boilerplate are only eligible if marked as content. Those flagged `barred` are never eligible.
    """
    base_scores: dict[Container | None, float] = defaultdict(float)
    for container in reversed(page.containers):
        if not _is_menu(container):
            base_scores[container] += (
                container.chars - (1 - LINK_TEXT_WEIGHT) * container.link_chars
            )
        if container.parent and container.marks == container.parent.marks:
            base_scores[container.parent] += SCORE_DECAY * base_scores[container]

    def weight(container: Container) -> float:
        bonus = (
            ARTICLE_BONUS
            if container.tag == "article"
            else CONTENT_BONUS if container.says_content else 1
        )
        return bonus * BOILERPLATE_PENALTY**container.marks

    eligible = (
        container
        for container in page.containers
        if not container.marks or container.says_content
    )
    return {
        container: base_scores[container] * weight(container)
        for container in eligible
        if not container.barred
    }


def _best_container_path(scores: dict[Container, float]) -> str | None:
    """Return the path of the highest-scoring container, or None if it has no text."""
    best = max(scores, key=scores.__getitem__)
    return _container_paths(scores)[best] if scores[best] > 0 else None


def _container_paths(containers: Collection[Container]) -> dict[Container, str]:
    """Map each container to its generalised path, appending the label when different labels share that path."""
    label_counts = Counter(
        path
        for path, _ in {(container.path, container.label) for container in containers}
    )
    return {
        node: ">".join(node.path)
        + (f"[{node.label}]" if label_counts[node.path] > 1 else "")
        for node in containers
    }


def _is_menu(container: Container) -> bool:
    return (
        container.links >= MENU_LINKS
        and container.link_chars >= MENU_SHARE * container.chars
    )


def _host() -> Column:
    return F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
