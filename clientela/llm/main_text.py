"""Extract the main text of web pages by scoring their DOM trees."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from clientela.functions.binding import evaluate_once
from clientela.llm.html_tree import HEADING_TAGS, Block, Element, PageTree
from clientela.llm.tasks import use_small_batches


def _compile_name_pattern(words: str, stems: str) -> re.Pattern:
    """Compile a regex matching ``stems`` anywhere, and ``words`` as in ``top-nav`` or ``topNav`` but not ``has-nav``."""
    prefix_lookbehinds = "".join(
        f"(?<!{prefix}[-_])" for prefix in ("has", "with", "no", "tag", "category")
    )
    word_pattern = f"(?:(?<![a-zA-Z])|(?<=[a-z])(?=[A-Z]))(?i:(?:{'|'.join(words.split())})s?)(?![a-z])"
    return re.compile(
        f"{prefix_lookbehinds}(?:{word_pattern}|(?i:{'|'.join(stems.split())}))"
    )


# Words and stems commonly used in class, id and role attributes to mark asides, boilerplate and article content.
# Boilerplate names may also appear on a wrapper around the article.
ASIDE_PATTERN = _compile_name_pattern(
    "consent discussion gdpr promo recommended related replies reply respond share sharing social subscribe",
    stems="advert comment(?!ary) cookie newsletter sponsor",
)
BOILERPLATE_PATTERN = _compile_name_pattern(
    """ad alert aside complementary contentinfo copyright dialog disclaimer foot login masthead modal nav navbar
    notice pager pagination popup search side signup toolbar topbar""",
    stems="banner breadcrumb footer header menu navigation sidebar widget",
)
CONTENT_PATTERN = _compile_name_pattern(
    "body entry main post story", stems="article content"
)
INLINE_ASIDE_PATTERN = _compile_name_pattern("ad promo share", stems="advert sponsor")

# Common comment section headings in English, German, French and Spanish.
COMMENTS_TITLE_PATTERN = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|responses|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)

BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
PART_TAGS = frozenset("blockquote dl figure hgroup ol tbody thead tr ul".split())

ARTICLE_POINTS, CONTENT_WEIGHT = 25, 2
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
MENU_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` (see :func:`main_text`) and its length ``n_chars``.

    Extraction runs row by row in the scan stage, so null ids and duplicate rows are preserved and empty input gives
    empty output. Null HTML yields an empty string. Other columns pass through, except that existing ``text`` and
    ``n_chars`` columns are overwritten.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (
                main_text((page.as_py() or b"").decode("utf-8-sig", "replace"))
                for page in html
            ),
            pa.string(),
        )

    use_small_batches(pages.sparkSession)
    extracted = pages.withColumn(
        "text", evaluate_once(extract(col("html").cast("binary")))
    ).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article's text blocks joined by single spaces, or an empty string if the page has no article.

    Menus, notices, ads, forms and comments are filtered out by tag, class, id and role. Each remaining paragraph is
    scored by length and comma count, and its score propagates to its ancestors with decreasing weight. After a link
    density penalty, the top-scoring element is selected along with its high-scoring siblings. Ties are broken by
    document order. There is no limit on page length or depth, and malformed markup never raises an error.
    """
    page = PageTree(html, INLINE_ASIDE_PATTERN)
    elements = page.elements
    is_boilerplate = _flag_boilerplate(elements, page.blocks)
    blocks = [block for block in page.blocks if not is_boilerplate[block.owner]]
    chars = _subtree_totals(
        elements, ((block.owner, len(block.text)) for block in blocks)
    )
    link_chars = _subtree_totals(
        elements, ((block.owner, block.link_chars) for block in blocks)
    )
    link_density = [links / max(total, 1) for links, total in zip(link_chars, chars)]
    direct_scores, inherited_scores = _score_containers(elements, blocks, chars)
    title_containers = {element.parent for element in elements if element.tag == "h1"}
    title_containers |= {
        elements[i].parent
        for i in title_containers
        if elements[i].tag == "header" and not is_boilerplate[i]
    }
    articles = {
        i for i, element in enumerate(elements) if element.tag == "article" and chars[i]
    }
    scores = {}
    for i in sorted(direct_scores | inherited_scores):
        bonus = (
            CONTENT_WEIGHT
            * direct_scores[i]
            * (i in title_containers or _is_content(elements[i]))
        )
        # When there are multiple articles, those without the page title are teasers or comments.
        bonus += ARTICLE_POINTS * (
            i in articles and (i in title_containers or len(articles) == 1)
        )
        scores[i] = (direct_scores[i] + inherited_scores[i] + bonus) * (
            1 - link_density[i]
        )
    if not any(scores.values()):
        return ""
    top = max(scores, key=scores.get)
    min_score = max(
        SIBLING_POINTS, SIBLING_SHARE * (direct_scores[top] + inherited_scores[top])
    )
    high_scoring = {
        i
        for i, score in direct_scores.items()
        if score * (1 - link_density[i]) >= min_score
    }
    best = _expand_to_container(elements, chars, top)
    siblings = _find_content_siblings(
        elements, best, high_scoring, blocks
    ) | _find_wrapper_siblings(elements, best, blocks, chars)
    selected = {best} | {i for i in siblings if link_density[i] <= MENU_LINK_DENSITY}
    for i, element in enumerate(elements[1:], 1):
        if element.parent in selected and (
            link_density[i] <= MENU_LINK_DENSITY or _is_paragraph_or_table_part(element)
        ):
            selected.add(i)
    return " ".join(block.text for block in blocks if block.owner in selected)


def _subtree_totals(
    elements: Sequence[Element], amounts: Iterable[tuple[int, int]]
) -> list[int]:
    totals = [0] * len(elements)
    for i, amount in amounts:
        totals[i] += amount
    for i in range(len(elements) - 1, 0, -1):
        totals[elements[i].parent] += totals[i]
    return totals


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        element.names and CONTENT_PATTERN.search(element.names)
    )


def _is_paragraph_or_table_part(element: Element) -> bool:
    return element.tag in PARAGRAPH_TAGS or element.tag in ("td", "th", "tr")


def _flag_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[bool]:
    """Flag boilerplate subtrees. An article wrapper holding most of the non-link text is never flagged by name."""
    prose_chars = _subtree_totals(
        elements,
        ((block.owner, len(block.text) - block.link_chars) for block in blocks),
    )
    title_counts = _subtree_totals(
        elements, ((i, item.tag in ("h1", "main")) for i, item in enumerate(elements))
    )
    article_counts = _subtree_totals(
        elements, ((i, item.tag == "article") for i, item in enumerate(elements))
    )
    comments = _find_comments(elements, blocks, title_counts)
    is_boilerplate = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        # Match headings by class only, since their id usually repeats their text.
        names = element.classes if element.tag in HEADING_TAGS else element.names
        has_most_prose = 2 * prose_chars[i] > prose_chars[0]
        if is_boilerplate[element.parent] or i in comments:
            is_boilerplate[i] = True
        elif title_counts[i] and elements[element.parent].tag == "article":
            is_boilerplate[i] = False
        elif element.tag in BOILERPLATE_TAGS:
            is_boilerplate[i] = True
        elif ASIDE_PATTERN.search(names):
            is_boilerplate[i] = not (has_most_prose and title_counts[i])
        elif element.tag == "form" or (
            element.tag not in HEADING_TAGS and BOILERPLATE_PATTERN.search(names)
        ):
            is_boilerplate[i] = not (
                has_most_prose and (title_counts[i] or article_counts[i])
            )
    return is_boilerplate


def _find_comments(
    elements: Sequence[Element], blocks: Sequence[Block], title_counts: Sequence[int]
) -> set[int]:
    """Find unlabelled comments: a comments heading and its later siblings, or sibling articles in a titled article."""
    heading_by_parent = {}
    for i, text, _ in blocks:
        if (
            elements[i].tag in HEADING_TAGS
            and not title_counts[i]
            and COMMENTS_TITLE_PATTERN.fullmatch(text)
        ):
            heading_by_parent.setdefault(elements[i].parent, i)
    in_main_article = [False] * len(elements)
    for i, element in enumerate(elements):
        in_main_article[i] = in_main_article[element.parent] or (
            element.tag == "article" and title_counts[i] > 0
        )
    n_nested = Counter(
        item.parent
        for item in elements
        if item.tag == "article" and in_main_article[item.parent]
    )
    return {
        i
        for i, item in enumerate(elements)
        if i >= heading_by_parent.get(item.parent, i + 1)
        or (item.tag == "article" and n_nested[item.parent] > 1)
        if not title_counts[i]
    }


def _score_containers(
    elements: Sequence[Element], blocks: Sequence[Block], chars: Sequence[int]
) -> tuple[Counter, Counter]:
    """Return each container's direct paragraph score and the score it inherits from up to four levels below."""
    direct_scores = Counter()
    inherited_scores = Counter()
    for i, text, _ in blocks:
        score = (
            min(len(text) / 25, 1) + len(text) / 100 + sum(map(text.count, ",،、，"))
        )
        if elements[i].tag in PARAGRAPH_TAGS or (
            chars[i] == len(text) and not _is_content(elements[i])
        ):
            i = elements[i].parent
        direct_scores[i] += score
        for divisor in (2, 6, 9, 12):
            if i:
                i = elements[i].parent
                inherited_scores[i] += score / divisor
    return direct_scores, inherited_scores


def _expand_to_container(
    elements: Sequence[Element], chars: Sequence[int], best: int
) -> int:
    """Return the article enclosing ``best``, falling back to the outermost container that adds no text."""
    i = best
    while i and elements[i].tag != "article":
        i = elements[i].parent
    while (
        not i
        and best
        and (
            elements[best].tag in PART_TAGS
            or chars[elements[best].parent] == chars[best]
        )
    ):
        best = elements[best].parent
    return i or best


def _find_content_siblings(
    elements: Sequence[Element],
    best: int,
    high_scoring: set[int],
    blocks: Sequence[Block],
) -> set[int]:
    """Find siblings of ``best`` that score highly, share its tag and classes, or hold its title or more body text."""
    best_element = elements[best]
    siblings = {
        i
        for i, element in enumerate(elements)
        if i and best and element.parent == best_element.parent
    }
    selected = siblings & high_scoring
    if best_element.tag == "section" or (
        best_element.classes and best_element.tag != "article"
    ):
        selected |= {
            i
            for i in siblings
            if (elements[i].tag, elements[i].classes)
            == (best_element.tag, best_element.classes)
        }
    for i, text, link_chars in blocks:
        if (
            i in siblings
            and best_element.tag != "article"
            and 4 * link_chars < len(text)
        ):
            if _is_continuation(elements[i], text, link_chars, i < best):
                selected.add(i)
    return selected


def _find_wrapper_siblings(
    elements: Sequence[Element],
    best: int,
    blocks: Sequence[Block],
    chars: Sequence[int],
) -> set[int]:
    """If ``best`` wraps a single block, find matching siblings that wrap a single paragraph or title."""
    block_by_wrapper = {}
    for block in blocks:
        i = block.owner
        while i and chars[elements[i].parent] == len(block.text):
            i = elements[i].parent
        if chars[i] == len(block.text) and elements[i].parent == elements[best].parent:
            block_by_wrapper[i] = block
    if best not in block_by_wrapper or elements[best].tag == "article":
        return set()
    return {
        i
        for i, (owner, text, link_chars) in block_by_wrapper.items()
        if (elements[i].tag, elements[i].names)
        == (elements[best].tag, elements[best].names)
        and _is_continuation(elements[owner], text, link_chars, i < best)
    }


def _is_continuation(
    element: Element, text: str, link_chars: int, precedes_best: bool
) -> bool:
    """Return whether a sibling block is the best element's title or a continuation of its body text."""
    is_prose = element.tag == "p" and (
        len(text) > 80 or (not link_chars and text.endswith("."))
    )
    return is_prose or (element.tag in HEADING_TAGS and precedes_best)
