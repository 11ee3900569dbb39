"""Vectorized extraction of HTML elements and their text from an Arrow batch of pages.

Spark's string functions cannot handle nested markup. A batch is split into *tokens*, each a tag plus the
text that follows it, and an element is a range of tokens. No DOM tree is built: searches are array
operations over the batch, and Python only processes the distinct tags and texts that are requested.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# HTML void elements, and the tags that implicitly close a table element whose end tag is omitted.
VOID_TAGS = (
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)
TABLE_SECTION_TAGS = ("thead", "tbody", "tfoot")
IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(TABLE_SECTION_TAGS, ("table", *TABLE_SECTION_TAGS)),
    "tr": ("table", *TABLE_SECTION_TAGS, "tr"),
    **dict.fromkeys(("th", "td"), ("table", *TABLE_SECTION_TAGS, "tr", "th", "td")),
}

# Patterns for all cases where "<" and ">" are not plain tag delimiters.
_COMMENT_PATTERN = rb"<!--.*?(?:-->|\z)|<[!?][^>]*>?"
_SCRIPT_OR_STYLE_PATTERN = (
    rb"<script[\s/>].*?(?:</script\s*>|\z)|<style[\s/>].*?(?:</style\s*>|\z)"
)
_TAG_WITH_QUOTED_BRACKET_PATTERN = (
    rb"""<[a-z](?:[^<>"']|"[^<>"]*"|'[^<>']*')*"""
    rb"""=\s*(?:"[^"]*[<>][^"]*"|'[^']*[<>][^']*')"""
    rb"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*>"""
)
_BRACKET_IN_TEXT_PATTERN = rb"<+[^a-z/!?<]"
_IRREGULAR_MARKUP_PATTERN = b"(?is)" + b"|".join(
    (
        _COMMENT_PATTERN,
        _SCRIPT_OR_STYLE_PATTERN,
        _TAG_WITH_QUOTED_BRACKET_PATTERN,
        _BRACKET_IN_TEXT_PATTERN,
    )
)
# A byte sequence that cannot occur in valid UTF-8.
_SENTINEL = b"\xff\x00\xfe"

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def _normalize_match(found: bytes) -> bytes:
    """Rewrite an ``_IRREGULAR_MARKUP_PATTERN`` match as plain markup. A script or style becomes an empty element."""
    if found.startswith((b"<!", b"<?")):
        return b""
    if re.match(rb"(?i)<(script|style)[\s/>]", found):
        return b"<br>"
    if found[1:2].isalpha():
        return b"<" + found[1:-1].replace(b"<", b"&lt;").replace(b">", b"&gt;") + b">"
    return found.replace(b"<", b"&lt;")


def _normalize_html(html: pa.Array) -> pa.Array:
    delimited = pc.replace_substring_regex(
        html.cast(pa.binary()).fill_null(b""),
        _IRREGULAR_MARKUP_PATTERN,
        _SENTINEL + rb"\0" + _SENTINEL,
    )
    pages = [page.split(_SENTINEL) for page in delimited.to_pylist()]
    for parts in pages:
        parts[1::2] = map(_normalize_match, parts[1::2])
    return pa.array([b"".join(parts) for parts in pages], pa.binary())


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric references to eight significant digits.

    Python rejects integers with thousands of digits. Eight already exceed the Unicode range and decode to U+FFFD.
    """
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_attributes(tag: bytes) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(tag.decode(errors="replace"))[1:])
    return {
        name.lower(): _decode_entities(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _parse_text(runs: bytes) -> str:
    return " ".join(
        "".join(map(_decode_entities, runs.decode(errors="replace").split("<"))).split()
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into two parallel arrays: the range index of each value, and the value."""
    sizes = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes.cumsum() + sizes)[range_indices],
    )


def map_distinct_values(
    values: pa.Array, func: Callable, dtype: pa.DataType
) -> pa.Array:
    """Map ``func`` over ``values``, calling it once per distinct value. Nulls are preserved."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return pa.array([func(value) for value in distinct], dtype).take(encoded.indices)


class Tokens:
    """The tokens of a batch of pages, in document order. End tag names start with a slash."""

    def __init__(self, html: pa.Array):
        pages = pc.split_pattern(_normalize_html(html), "<")
        tokens = pages.values.dictionary_encode()
        token_parts = pc.extract_regex(
            tokens.dictionary, r"(?s)^(?P<tag>[^>]*)>(?P<text>.*)$"
        )
        tags = token_parts.field("tag").dictionary_encode()
        raw_tags = tags.dictionary.to_numpy(zero_copy_only=False)
        names = pc.extract_regex(tags.dictionary, r"^(?P<name>/?[\w:-]*)").field("name")
        names = pc.ascii_lower(names.cast(pa.string())).dictionary_encode()
        name_codes = names.indices.take(tags.indices).take(tokens.indices).to_numpy()
        name_order = np.argsort(
            name_codes.astype(np.min_scalar_type(len(names.dictionary))), kind="stable"
        )

        self.page_bounds = pages.offsets.to_numpy().astype(np.intp)
        self.names = pa.DictionaryArray.from_arrays(name_codes, names.dictionary)
        self.texts = pa.DictionaryArray.from_arrays(
            tokens.indices, token_parts.field("text")
        )
        self.tags = tags.take(tokens.indices)
        self.attributes = cache(lambda tag_code: _parse_attributes(raw_tags[tag_code]))
        self._positions = dict(
            zip(
                names.dictionary.to_pylist(),
                np.split(name_order, np.bincount(name_codes).cumsum()),
            )
        )
        self._ends = np.zeros(len(tokens), np.int32)
        self.table_depth = self._depths("table")

    def named(self, *names: str) -> np.ndarray:
        """Return the sorted positions of the tags with any of the given names."""
        positions = [self._positions.get(name, np.empty(0, np.intp)) for name in names]
        return (
            positions[0]
            if len(positions) == 1
            else np.sort(np.concatenate(positions), kind="stable")
        )

    def ends(self, starts: np.ndarray) -> np.ndarray:
        """Return the end positions of the elements that begin at ``starts``."""
        while len(unresolved := starts[self._ends[starts] == 0]):
            self._find_ends(self.names[unresolved[0]].as_py())
        return self._ends[starts]

    def _find_ends(self, name: str) -> None:
        """Cache where each ``name`` element ends: at the next same-depth tag that can close it, or the batch end."""
        closing_names = IMPLICITLY_CLOSED_BY.get(name, (name,))
        candidates = self.named(
            *closing_names, *(f"/{closing_name}" for closing_name in closing_names)
        )
        depths = self.table_depth if closing_names[0] == "table" else self._depths(name)
        candidates = candidates[np.argsort(depths[candidates], kind="stable")]
        next_positions = np.full_like(self._ends, len(self._ends))
        same_depth = np.diff(depths[candidates]) == 0
        next_positions[candidates[:-1][same_depth]] = candidates[1:][same_depth]
        self._ends[self.named(name)] = next_positions[self.named(name)]

    def _depths(self, name: str) -> np.ndarray:
        """Return each token's nesting depth in ``name`` elements. An element's start and end tags count as inside it."""
        deltas = np.zeros(len(self._ends) + 1, np.int32)
        deltas[self.named(name)] += 1
        deltas[self.named(f"/{name}") + 1] -= 1
        return deltas.cumsum(out=deltas)


@dataclass(frozen=True)
class Elements:
    """HTML elements as token ranges. ``parents`` indexes into ``within``; a missing element is an empty range."""

    tokens: Tokens
    starts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    within: "Elements | None" = None

    @classmethod
    def pages(cls, html: pa.Array) -> "Elements":
        """Return one root element per page. Unclosed elements end at the page boundary."""
        tokens = Tokens(html)
        return cls(
            tokens,
            tokens.page_bounds[:-1],
            tokens.page_bounds[1:],
            np.arange(len(html)),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> "Elements":
        return replace(
            self,
            starts=self.starts[index],
            ends=self.ends[index],
            parents=self.parents[index],
        )

    @property
    def absent(self) -> pa.Array:
        """Boolean mask of the elements that were not found."""
        return pa.array(self.starts == self.ends)

    def find_all(self, *names: str) -> "Elements":
        """Return the descendants with any of the given tag names."""
        return self._inside(self.tokens.named(*names))

    def parts(self, *names: str) -> "Elements":
        """Like ``find_all`` for a table's sections, rows or cells, but excluding those of nested tables."""
        descendants = self.find_all(*names)
        depth = self.tokens.table_depth
        return descendants[
            depth[descendants.starts] == depth[self.starts][descendants.parents]
        ]

    def identified(self) -> "Elements":
        """Return the descendants that have an id, keeping the first occurrence of each id per parent."""
        may_have_id = pc.match_substring_regex(
            self.tokens.tags.dictionary, r"(?is)^[a-z].*\Wid\s*="
        )
        return self._inside(
            np.flatnonzero(np.asarray(may_have_id)[self.tokens.tags.indices])
        ).first_by("id")

    def where(self, values: pa.Array, predicate: Callable[[str], object]) -> "Elements":
        """Filter to the elements whose entry in ``values`` is non-null and satisfies ``predicate``."""
        return self[
            np.asarray(
                map_distinct_values(
                    values, lambda value: bool(predicate(value)), pa.bool_()
                ).fill_null(False)
            )
        ]

    def first(self) -> "Elements":
        """Return the first element of each parent, or an empty range if it has none."""
        indices = np.flatnonzero(np.diff(self.parents, prepend=-1))
        starts, ends = np.zeros((2, len(self.within)), np.intp)
        starts[self.parents[indices]], ends[self.parents[indices]] = (
            self.starts[indices],
            self.ends[indices],
        )
        return replace(self, starts=starts, ends=ends, parents=np.arange(len(starts)))

    def first_by(self, attribute: str) -> "Elements":
        """Deduplicate by parent and ``attribute`` value, keeping the first. Elements without it are dropped."""
        codes = (
            self.attribute(attribute)
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        indices = np.sort(
            np.unique(self.parents * (len(self) + 1) + codes, return_index=True)[1]
        )
        return self[indices[codes[indices] >= 0]]

    def per_parent(self, values: pa.Array) -> pa.ListArray:
        """Group per-element ``values`` into one list per parent. The list is null for a missing parent."""
        offsets = np.append(
            0, np.bincount(self.parents, minlength=len(self.within)).cumsum()
        )
        return pa.ListArray.from_arrays(offsets, values, mask=self.within.absent)

    def name(self) -> pa.Array:
        """Return the lowercase tag names."""
        return self.tokens.names.take(self._present()).dictionary_decode()

    def attribute(self, name: str) -> pa.Array:
        """Return each element's value for the attribute, with entities decoded."""
        tag_codes = self.tokens.tags.indices.take(self._present())
        return map_distinct_values(
            tag_codes,
            lambda tag_code: self.tokens.attributes(tag_code).get(name),
            pa.string(),
        )

    def text(self) -> pa.Array:
        """Return each element's text content, with entities decoded and whitespace collapsed."""
        runs = self._joined(
            lambda positions: self.tokens.texts.take(positions).dictionary_decode()
        )
        return map_distinct_values(runs, _parse_text, pa.string())

    def has_sole_text(self) -> pa.Array:
        """Return whether each element consists only of start tags, one text node and end tags, in that order."""

        def classify_tag(name: str) -> bytes:
            return (
                b"end"
                if name.startswith("/")
                else b"void" if name in VOID_TAGS else b"start"
            )

        def classify_tokens(positions: np.ndarray) -> pa.Array:
            tag_types = map_distinct_values(
                self.tokens.names.take(positions), classify_tag, pa.binary()
            )
            has_no_text = pc.equal(
                self.tokens.texts.take(positions).dictionary_decode(), b""
            )
            return pc.binary_join_element_wise(
                tag_types, pc.if_else(has_no_text, b"", b" text"), b""
            )

        match_sole_text = re.compile(b"(start<)*start text(<end)*").fullmatch
        return map_distinct_values(
            self._joined(classify_tokens),
            lambda found: bool(match_sole_text(found)),
            pa.bool_(),
        )

    def _inside(self, candidates: np.ndarray) -> "Elements":
        parents, indices = _expand_ranges(
            np.searchsorted(candidates, self.starts, "right"),
            np.searchsorted(candidates, self.ends),
        )
        starts = candidates[indices]
        return Elements(
            self.tokens,
            starts,
            np.minimum(self.tokens.ends(starts), self.ends[parents]),
            parents,
            self,
        )

    def _present(self) -> pa.Array:
        return pa.array(self.starts, mask=self.starts == self.ends)

    def _joined(self, get_values: Callable[[np.ndarray], pa.Array]) -> pa.Array:
        """Apply ``get_values`` to the token positions and concatenate the results per element, separated by "<"."""
        _, positions = _expand_ranges(self.starts, self.ends)
        offsets = np.append(0, (self.ends - self.starts).cumsum())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, get_values(positions), mask=self.absent),
            b"<",
        )
