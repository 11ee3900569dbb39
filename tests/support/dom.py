"""A slow, simple DOM built on the standard library's HTML parser, used as a reference for the fast extraction."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {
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
}


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    parent: "Node | None" = None
    children: list = field(default_factory=list)

    @property
    def classes(self) -> set[str]:
        return set(self.attributes.get("class", "").split())

    @property
    def stat(self) -> str | None:
        return self.attributes.get("data-stat")

    @property
    def text(self) -> str:
        return " ".join(self._characters().split())

    @property
    def has_sole_text(self) -> bool:
        return len(self.children) == 1 and (
            isinstance(self.children[0], str) or self.children[0].has_sole_text
        )

    def _characters(self) -> str:
        return "".join(
            child if isinstance(child, str) else child._characters()
            for child in self.children
        )

    def find_all(self, *tags: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if not tags or child.tag in tags:
                    yield child
                yield from child.find_all(*tags)

    def find(self, *tags: str) -> "Node | None":
        return next(self.find_all(*tags), None)

    def closest(self, *tags: str) -> "Node | None":
        return self.parent and (
            self.parent if self.parent.tag in tags else self.parent.closest(*tags)
        )

    def ids(self) -> dict[str, "Node"]:
        nodes_by_id = {}
        for node in self.find_all():
            if "id" in node.attributes:
                nodes_by_id.setdefault(node.attributes["id"], node)
        return nodes_by_id

    def rows(self, section: str = "table") -> list["Node"]:
        """Return the rows in ``thead`` or ``tfoot``, or the body rows by default, excluding nested tables."""
        table_rows = (
            row for row in self.find_all("tr") if row.closest("table") is self
        )
        return [
            row
            for row in table_rows
            if row.closest("thead", "tfoot", "table").tag == section
        ]

    def cells(self) -> list["Node"]:
        return [
            cell for cell in self.find_all("td", "th") if cell.closest("tr") is self
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document")

    def handle_starttag(self, tag, attrs):
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        closed_node = (
            self.current if self.current.tag == tag else self.current.closest(tag)
        )
        if closed_node:
            self.current = closed_node.parent

    def handle_data(self, data):
        children = self.current.children
        if self.current.tag in ("script", "style"):
            return
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def expand_cell_spans(rows: list[Node]) -> list[dict[int, str]]:
    """Return each row's cell texts by column index, repeating each cell across its colspan and rowspan."""
    grid = [{} for _ in rows]
    for row_no, row in enumerate(rows):
        for cell in row.cells():
            for _ in range(int(cell.attributes.get("colspan", 1))):
                col_no = next(
                    index
                    for index in range(len(grid[row_no]) + 1)
                    if index not in grid[row_no]
                )
                for spanned_row in grid[
                    row_no : row_no + int(cell.attributes.get("rowspan", 1))
                ]:
                    spanned_row[col_no] = cell.text
    return grid
