"""Extract the main text of web pages by inferring each site's template (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page of the site: they share an *occurrence
vector* and form an *equivalence class*. The template consists of the frequent classes that are consistently ordered
and properly nested. The gap between two template tokens is a *slot*, and the element enclosing the slots that
contain the site's prose is extracted in full.

An occurrence vector has one entry per page, so it is never materialised. Its hash is a sum over pages, which Spark
aggregates map-side. No task needs all pages of a site, and a large site's template join is spread across many tasks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from kerbside.llm.crowds import Crowds
from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    struct_array,
    chunked_arrow_udf,
    select_and_cast,
)
from kerbside.llm.html_articles import ArticleExtractor
from kerbside.llm.html_tokens import Page
from kerbside.llm.url_filter import url_host

_MAX_VIOLATION_RATE = 0.05
_STATIC_TEXT_SHARE = 0.8
# Static template text keeps a small weight because a site of duplicate pages has no other text.
_STATIC_TEXT_WEIGHT = 1 / 16
_OUTLINE_TYPE = pa.struct(
    {
        "tokens": pa.list_(pa.int64()),
        "is_first": pa.list_(pa.bool_()),
        "prose": pa.list_(pa.int32()),
    }
)


class Template:
    """A site's equivalence classes, most frequent first, and the mean amount of ``prose`` in each slot."""

    def __init__(
        self,
        classes: Sequence[dict] = (),
        prose: Sequence[tuple[int, float]] | None = None,
    ):
        self.classes = classes
        self.prose = dict(prose or ())
        self.places = {
            token: (class_idx, rank)
            for class_idx, eq_class in enumerate(classes)
            for rank, token in enumerate(eq_class["tokens"])
        }
        self._repeated = {
            token
            for eq_class in classes
            if eq_class["repeats"]
            for token in eq_class["tokens"]
        }

    @classmethod
    def single_slot(cls) -> "Template":
        """Return a fallback template that treats the whole page as a single prose slot."""
        return cls(prose=[(0, 1.0)])

    def nest(self, tokens: Sequence[int]) -> tuple[list[int], set[int]]:
        """Return the slot of each token on a page, and the classes that violate ordering or nesting on that page.

        A slot is identified by its opening token, and a class by its first token. A class that repeats on a page,
        such as the paragraphs of an article, counts as content of the enclosing slot.
        """
        slots, violated, slot = [], set(), 0
        # Maps each open class, outermost first, to its next expected rank and its enclosing slot.
        open_classes: dict[int, tuple[int, int]] = {}
        for token in tokens:
            slots.append(slot)
            if token not in self.places:
                continue
            class_idx, rank = self.places[token]
            expected_rank, parent_slot = open_classes.get(class_idx, (0, slot))
            if rank != expected_rank:
                violated.add(class_idx)
                continue
            while rank and (innermost := next(reversed(open_classes))) != class_idx:
                violated.add(max(innermost, class_idx))
                del open_classes[innermost]
            if rank + 1 < len(self.classes[class_idx]["tokens"]):
                open_classes[class_idx] = rank + 1, parent_slot
                slot = parent_slot if self.classes[class_idx]["repeats"] else token
            else:
                open_classes.pop(class_idx, None)
                slot = parent_slot
        return slots, {
            self.classes[class_idx]["tokens"][0]
            for class_idx in violated.union(open_classes)
        }

    def main_text(self, page: Page) -> str:
        """Return the page's article text, one block per line. Each slot is weighted by its site-wide mean prose."""
        slots = self.nest(page.tokens)[0]
        slot_totals = defaultdict(float)
        amounts = [
            (
                slots[block.position],
                self.amount(page.tokens[block.position], block.prose),
            )
            for block in page.blocks
        ]
        for slot, amount in amounts:
            slot_totals[slot] += amount
        expected_prose = [
            amount and self.prose.get(slot, 0) * amount / slot_totals[slot]
            for slot, amount in amounts
        ]
        return "\n".join(
            block.text
            for block in ArticleExtractor(
                page, expected_prose, self.places, self._repeated
            ).blocks()
        )

    def amount(self, token: int, prose: int) -> float:
        """Return a text block's contribution to its slot, down-weighting static template text."""
        return prose * _STATIC_TEXT_WEIGHT if token in self.places else prose


def infer_templates(
    pages: DataFrame, min_pages: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Infer a ``template`` per ``host``, holding the valid token ``classes`` and the mean ``prose`` of each slot.

    A class must occur on at least ``min_pages`` distinct pages and ``min_share`` of the host's pages. The latter bounds
    a template's size to a multiple of the host's mean page size. All pages are counted, after removing duplicates.
    """
    pages_with_host = select_and_cast(pages, url="string", html="string").withColumn(
        "host", url_host(col("url"))
    )
    outline_udf = chunked_arrow_udf(
        _extract_outlines,
        "tokens array<long>, is_first array<boolean>, prose array<int>",
    )
    parsed = pages_with_host.where("host != '' AND html != ''").select(
        "host",
        xxhash64("html").alias("page"),
        once(outline_udf("html")).alias("outline"),
    )
    outlines = materialise_and_clean_shuffle(
        parsed.select("host", "page", "outline.*").dropDuplicates(["host", "page"])
    )

    skewed_hosts = Crowds.of(outlines, "host")
    classes = materialise_and_clean_shuffle(
        _find_frequent_classes(outlines, skewed_hosts, min_pages, min_share)
    )
    with_candidates = skewed_hosts.join(
        outlines,
        materialise_and_clean_shuffle(_collect_host_templates(classes)),
        "host",
        "page",
    )
    violations = with_candidates.select(
        "host",
        explode(_apply_outline_udf(_find_violated_classes, "array<long>")).alias(
            "name"
        ),
    )
    class_stats = classes.join(
        violations.groupBy("host", "name").count(), ["host", "name"], "left"
    )
    valid_templates = materialise_and_clean_shuffle(
        _collect_host_templates(
            class_stats.where(f"coalesce(count, 0) <= {_MAX_VIOLATION_RATE} * support")
        )
    )

    slot_totals = _apply_outline_udf(_prose_by_slot, "map<long, double>")
    with_templates = skewed_hosts.join(outlines, valid_templates, "host", "page")
    slot_prose = with_templates.select(
        "host", explode(slot_totals).alias("slot", "prose")
    )
    slot_means = slot_prose.groupBy("host", "slot").agg(avg("prose").alias("prose"))
    prose = slot_means.groupBy("host").agg(
        map_from_entries(collect_list(struct("slot", "prose"))).alias("prose")
    )
    template = struct("template.classes", "prose").alias("template")
    return materialise_and_clean_shuffle(
        valid_templates.join(prose, "host", "left").select("host", template)
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` extracted from each row's ``html``, its length ``n_chars``, and a ``templated`` flag.

    The site's template identifies the element that contains the article, and all its text is kept, including headings
    shared by every page. Markup, scripts, styles and sections of static template text are removed, as is anything
    marked as navigation, header, footer, sidebar, form, advert, notice or comment, unless it wraps the article.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    By default, ``templates`` are inferred from ``pages``. A page falls back to a single slot, with ``templated`` false,
    if its ``url`` has no host, the host has no other page, or it fills none of the template's slots. Null or empty
    ``html`` produces empty text, and duplicate rows get identical results.
    Pages are never truncated, empty input produces empty output, and added columns replace any of the same name.
    """
    templates = infer_templates(pages) if templates is None else templates
    pages_with_host = stash_columns(pages, url="string", html="string").withColumn(
        "host", url_host(col("url"))
    )
    skewed_hosts = Crowds.of(pages_with_host, "host")
    with_templates = skewed_hosts.join(
        pages_with_host,
        templates.select("host", "template"),
        "host",
        struct("url", "html"),
        "left",
    )
    extract_udf = chunked_arrow_udf(
        _extract_main_texts, "text string, templated boolean"
    )
    extracted = with_templates.withColumn(
        "main", once(extract_udf("html", "host", "template"))
    )
    return restore_columns(
        extracted,
        pages,
        text="main.text",
        n_chars="bigint(length(main.text))",
        templated="main.templated",
    )


def _find_frequent_classes(
    outlines: DataFrame, skewed_hosts: Crowds, min_pages: int, min_share: float
) -> DataFrame:
    """Return the frequent equivalence classes of each host.

    The columns are ``host``, ``tokens`` (in page order), ``name`` (the first token), ``support`` and ``repeats``.
    """
    occurrences = outlines.select(
        "host", "page", posexplode(arrays_zip("tokens", "is_first", "prose"))
    )
    # Sum the two signed 32-bit halves of the page hash separately to avoid overflow.
    vectors = occurrences.groupBy("host", col("col.tokens").alias("token")).agg(
        expr(
            "struct(sum(shiftright(page, 32)), sum(shiftright(shiftleft(page, 32), 32))) AS vector"
        ),
        expr("count_if(col.is_first) AS support"),
        expr("bool_or(NOT col.is_first) AS repeats"),
        expr("sum(if(col.is_first, pos, 0)) AS position"),
        expr("bool_or(col.prose IS NULL) AS is_tag"),
    )
    page_counts = outlines.groupBy("host").agg(count("*").alias("pages"))
    frequent_tokens = skewed_hosts.join(
        vectors.where(col("support") >= min_pages), page_counts, "host", "token"
    )
    classes = (
        frequent_tokens.where(col("support") >= min_share * col("pages"))
        .groupBy("host", "pages", "vector", "support", "repeats")
        .agg(
            expr("sort_array(collect_list(struct(position, token))).token AS tokens"),
            expr("any(is_tag) AS tags"),
        )
    )
    # A class with no tags is a quotation or a duplicated article, unless it appears on nearly every page.
    template_classes = classes.where(f"tags OR support >= {_STATIC_TEXT_SHARE} * pages")
    return template_classes.selectExpr(
        "host", "tokens", "tokens[0] AS name", "support", "repeats"
    )


def _collect_host_templates(classes: DataFrame) -> DataFrame:
    class_struct = struct("support", size("tokens").alias("size"), "tokens", "repeats")
    sorted_classes = sort_array(collect_list(class_struct), asc=False)
    return classes.groupBy("host").agg(
        struct(sorted_classes.alias("classes")).alias("template")
    )


def _apply_outline_udf(func, return_type: str) -> Column:
    return arrow_udf(func, return_type)("host", "template", "tokens", "prose")


def _iter_templates(hosts: pa.Array, templates: pa.Array) -> Iterator[Template]:
    cache: dict[str, Template] = {}
    for row_idx, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = Template(**(templates[row_idx].as_py() or {}))
        yield cache[host]


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    """Parse each page into parallel lists of tokens, first-occurrence flags and prose amounts (null for tags)."""
    outlines = []
    for page in map(Page.of, htmls.to_pylist()):
        first_positions, prose = {}, [None] * len(page.tokens)
        for block in page.blocks:
            prose[block.position] = block.prose
        is_first = [
            first_positions.setdefault(token, i) == i
            for i, token in enumerate(page.tokens)
        ]
        outlines.append((page.tokens, is_first, prose))
    return pa.array(outlines, _OUTLINE_TYPE)


def _find_violated_classes(
    hosts: pa.Array, templates: pa.Array, tokens: pa.Array, _: pa.Array
) -> pa.Array:
    pages = zip(
        _iter_templates(hosts, templates), tokens.to_numpy(zero_copy_only=False)
    )
    return pa.array(
        [
            list(template.nest(page_tokens.tolist())[1])
            for template, page_tokens in pages
        ],
        pa.list_(pa.int64()),
    )


def _prose_by_slot(
    hosts: pa.Array, templates: pa.Array, tokens: pa.Array, prose: pa.Array
) -> pa.Array:
    results = []
    for template, page_tokens, amounts in zip(
        _iter_templates(hosts, templates), tokens, prose
    ):
        page_tokens = page_tokens.values.to_numpy().tolist()
        slot_totals = defaultdict(float)
        for token, slot, amount in zip(
            page_tokens,
            template.nest(page_tokens)[0],
            amounts.values.fill_null(-1).to_numpy().tolist(),
        ):
            if amount >= 0:
                slot_totals[slot] += template.amount(token, amount)
        results.append(list(slot_totals.items()))
    return pa.array(results, pa.map_(pa.int64(), pa.float64()))


def _extract_main_texts(
    htmls: pa.Array, hosts: pa.Array, templates: pa.Array
) -> pa.Array:
    texts = []
    templated = []
    fallback_template = Template.single_slot()
    for template, page in zip(
        _iter_templates(hosts, templates), map(Page.of, htmls.to_pylist())
    ):
        text = template.main_text(page)
        texts.append(text or fallback_template.main_text(page))
        templated.append(bool(text))
    return struct_array(
        text=pa.array(texts, pa.string()), templated=pa.array(templated, pa.bool_())
    )
