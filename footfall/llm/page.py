"""A lenient single-pass HTML parser that represents a page as text blocks in nested containers."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by role.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
WRAPPER_TAGS = {"html", "head", "body"}
CONTAINER_TAGS = set(
    "article aside center div footer form header main nav ol section table td ul".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li p pre summary th tr".split()
)
BLOCK_TAGS |= CONTAINER_TAGS | HEADING_TAGS
NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# A form containing one of these tags wraps the whole page.
LANDMARK_TAGS = {"article", "main", "nav"}
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that indicate boilerplate, article content, or a modifier that only describes the page.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}
# Boilerplate keywords that some sites also use on page wrappers, and classes that make "sidebar" just a layout name.
WRAPPING_WORDS = set(
    "ad ads banner footer menu modal nav navbar navigation sidebar widget".split()
)
LAYOUT_CLASSES = {"layout", "page", "site"}
BOILERPLATE_ROLES = {"alertdialog", "dialog", "menubar", "search", "toolbar"}

MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({RAW_TEXT_TAGS.replace(" ", "|")})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keep at most eight digits: longer references are out of range anyway, and Python rejects ints with thousands of digits.
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

PATH_STEPS = 8


@dataclass(eq=False, slots=True)
class Element:
    """An open element. `marks` is its boilerplate depth: the number of boilerplate elements among it and its ancestors.

    `barred` is set if any of those can never contain the article, such as an aside or a comment.
    """

    tag: str
    parent: "Element | None" = None
    marks: int = 0
    barred: bool = False
    in_link: bool = False
    container: "Container | None" = None


@dataclass(eq=False, slots=True)
class Container:
    """An element that could contain the article. `path` identifies it and its nearest ancestors by tag and class.

    `label` is its raw class or id. The counts cover only direct text, excluding boilerplate and nested containers.
    """

    parent: "Container | None"
    tag: str
    path: tuple[str, ...]
    label: str = ""
    marks: int = 0
    barred: bool = False
    says_content: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0


@dataclass(frozen=True, slots=True)
class AttributeHints:
    """Classification hints derived from an element's attributes.

    `names` holds its sorted classes, falling back to its id, with page-specific numbers and topics removed.
    `boilerplate` holds the boilerplate keywords found in its class, id and role.
    """

    label: str = ""
    names: tuple[str, ...] = ()
    boilerplate: frozenset[str] = frozenset()
    says_content: bool = False
    says_header: bool = False
    is_excluded: bool = False


NO_HINTS = AttributeHints()


class Page:
    """A parsed HTML page, with its `containers` in document order.

    `texts` holds each text run with its block index, container and boilerplate depth.
    `titles` holds the block index and container of each top-level heading.
    """

    def __init__(self, html: str):
        self.containers = [Container(None, "body", ("body",))]
        self.texts: list[tuple[str, int, Container, int]] = []
        self.titles: list[tuple[int, Container]] = []
        self._top = Element("body", container=self.containers[0])
        self._open = Counter()
        self._block = 0
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0].removeprefix("﻿"))
        end_flags = parts[2::5]
        tags = [tag and tag.lower() for tag in parts[3::5]]
        for is_end_tag, tag, attributes, text in zip(
            end_flags, _drop_wrapper_form(end_flags, tags), parts[4::5], parts[5::5]
        ):
            if is_end_tag:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
            if text:
                self._add_text(text)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        element = self._top
        container = self._top.container
        self.texts.append((text, self._block, container, element.marks))
        if element.marks == container.marks:
            num_chars = len(text.strip())
            container.chars += num_chars
            if element.in_link and num_chars:
                container.link_chars += num_chars
                container.links += 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            self._close("p")
            for sibling in IMPLIED_END_TAGS.get(tag, ()):
                if self._top.tag == sibling:
                    self._close(sibling)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._add_text(" ")
        if (
            tag in VOID_TAGS
            or tag in WRAPPER_TAGS
            or (attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a")
        ):
            return

        parent = self._top
        # Classes inside code are only used for syntax highlighting.
        in_code = tag not in BLOCK_TAGS and (self._open["pre"] or self._open["code"])
        hints = (
            _parse_attributes(tag, attributes)
            if attributes and not in_code
            else NO_HINTS
        )
        is_content = hints.says_content or tag in ("article", "main")
        # A header inside an article contains its title, so it is not boilerplate.
        in_article = self._open["article"] or self._open["main"] or is_content
        is_page_header = (tag == "header" or hints.says_header) and not in_article
        is_excluded = hints.is_excluded or is_page_header or tag in NON_CONTENT_TAGS
        boilerplate_depth = parent.marks + bool(
            is_excluded or hints.boilerplate or tag == "form"
        )
        is_excluded = (
            is_excluded
            or parent.barred
            or not (is_content or hints.boilerplate <= WRAPPING_WORDS)
        )
        self._top = Element(
            tag,
            parent,
            boilerplate_depth,
            is_excluded,
            parent.in_link or tag == "a",
            parent.container,
        )
        self._open[tag] += 1
        if tag in CONTAINER_TAGS:
            path = (
                *parent.container.path[1 - PATH_STEPS :],
                ".".join([tag, *hints.names]),
            )
            self._top.container = Container(
                parent.container,
                tag,
                path,
                hints.label,
                boilerplate_depth,
                is_excluded,
                is_content,
            )
            self.containers.append(self._top.container)
        elif tag == "h1":
            self.titles.append((self._block, parent.container))

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed = None if self._open.get(tag) else tag
        while closed != tag:
            closed, self._top = self._top.tag, self._top.parent
            self._open[closed] -= 1
        self._block += tag in BLOCK_TAGS


def _drop_wrapper_form(
    end_flags: list[str | None], tags: list[str | None]
) -> list[str | None]:
    """Return `tags` with the start tag of any form that wraps the page replaced by None."""
    if "form" not in tags:
        return tags
    filtered_tags, form_index = list(tags), None
    for index, (is_end_tag, tag) in enumerate(zip(end_flags, tags)):
        if tag == "form":
            form_index = None if is_end_tag else index
        elif form_index is not None and tag in LANDMARK_TAGS and not is_end_tag:
            filtered_tags[form_index] = None
    return filtered_tags


def _parse_attributes(tag: str, attributes: str) -> AttributeHints:
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in HEADING_TAGS:
        # Ignore heading ids, which are generated from the heading text.
        values.pop("id", None)
    classes, ids, roles = (
        _tokenize_labels(values.get(key, "")) for key in ("class", "id", "role")
    )
    labels = classes + ids + roles
    names = tuple(sorted({"-".join(label) for label in classes or ids}))
    words = frozenset().union(*labels)
    boilerplate = words & BOILERPLATE_WORDS
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return AttributeHints(
        label=values.get("class") or values.get("id", ""),
        names=names,
        boilerplate=(
            boilerplate
            if LAYOUT_CLASSES.isdisjoint(names)
            else boilerplate - {"sidebar"}
        ),
        says_content=any(
            CONTENT_WORDS.intersection(label) and BOILERPLATE_WORDS.isdisjoint(label)
            for label in labels
        ),
        says_header="header" in words,
        is_excluded=bool(is_hidden) or values.get("role") in BOILERPLATE_ROLES,
    )


def _tokenize_labels(value: str) -> list[list[str]]:
    """Split each label in an attribute into words, dropping modifier labels that only describe the page."""
    labels = (
        [word.lower() for word in WORD_PATTERN.findall(label)]
        for label in value.split()
    )
    return [label for label in labels if label and label[0] not in MODIFIER_WORDS]
