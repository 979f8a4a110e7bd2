"""Pull labelled values out of stored search-result pages.

A statistics panel shows a label in one element and its value in the next
sibling element, for example ``<div><b>Graduation rate</b><span>87%</span>
</div>``.  Pages are ordinary (not well-formed) HTML, so the rule is
applied to a light element tree built with the standard-library HTML
tokenizer:

* comments and the content of ``script`` and ``style`` elements are
  ignored (labels often appear there in page code);
* the first element in document order whose own text (text directly inside
  it, not in child elements) contains the label, case-sensitive, is the
  label element;
* the value is the full text of the label element's next sibling element,
  entities decoded, white-space runs collapsed to one space and trimmed;
* no label element, or no next sibling element, gives NULL;
* end tags that HTML lets authors leave out are filled in, so that in
  ``<td>Graduation rate<td>87%`` the second cell follows the first.

The parsing runs inside an Arrow-batched pandas UDF, one page per call of
``label_values``.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The panel labels, as shown on the pages, and the output field for each.
PAGE_LABELS = {
    "cost_text": "Avg cost after aid",
    "graduation_text": "Graduation rate",
    "acceptance_text": "Acceptance rate",
}

def _make_label_values():
    """Build ``label_values`` and its helpers as closures.

    Functions made here are shipped to executors by value with the UDF,
    so workers need nothing from this package on their import path.
    """
    from html.parser import HTMLParser

    void = frozenset(
        ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
    )
    ignored = frozenset(["script", "style"])

    # Start tags that end an open element: which ones, and the elements that keep them apart.
    cell, entry = frozenset(["td", "th"]), frozenset(["dt", "dd"])
    ends = {
        "td": (cell, ["table", "tr"]), "th": (cell, ["table", "tr"]), "tr": (frozenset(["tr"]), ["table"]),
        "li": (frozenset(["li"]), ["ul", "ol"]), "dt": (entry, ["dl"]), "dd": (entry, ["dl"]),
    }
    blocks = (
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hr main menu nav ol p pre section table ul"
    )
    ends |= {tag: (frozenset(["p"]), ["table", "td", "th", "button", "object"]) for tag in blocks.split()}

    class Element:
        __slots__ = ("tag", "parent", "children")

        def __init__(self, tag, parent):
            self.tag = tag
            self.parent = parent
            self.children = []

    class TreeBuilder(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.root = Element("#document", None)
            self.stack = [self.root]
            self.ignoring = 0

        def handle_starttag(self, tag, attrs):
            if self.ignoring:
                return
            if tag in ignored:
                self.ignoring = 1
                return
            self.end_implied(tag)
            node = Element(tag, self.stack[-1])
            self.stack[-1].children.append(node)
            if tag not in void:
                self.stack.append(node)

        def end_implied(self, tag):
            ended, limits = ends.get(tag, ((), ()))
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag in ended:
                    del self.stack[i:]
                    return
                if self.stack[i].tag in limits:
                    return

        def handle_startendtag(self, tag, attrs):
            if self.ignoring:
                return
            self.stack[-1].children.append(Element(tag, self.stack[-1]))

        def handle_endtag(self, tag):
            if self.ignoring:
                if tag in ignored:
                    self.ignoring = 0
                return
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == tag:
                    del self.stack[i:]
                    return

        def handle_data(self, data):
            if not self.ignoring:
                self.stack[-1].children.append(data)

    def own_text(node):
        return "".join(c for c in node.children if isinstance(c, str))

    def all_text(node):
        parts = []
        todo = [node]
        while todo:
            cur = todo.pop()
            if isinstance(cur, str):
                parts.append(cur)
            else:
                todo.extend(reversed(cur.children))
        return "".join(parts)

    def elements(root):
        todo = list(reversed([c for c in root.children if not isinstance(c, str)]))
        while todo:
            cur = todo.pop()
            yield cur
            todo.extend(reversed([c for c in cur.children if not isinstance(c, str)]))

    def next_sibling_element(node):
        siblings = node.parent.children
        for later in siblings[siblings.index(node) + 1 :]:
            if not isinstance(later, str):
                return later
        return None

    def label_values(html, labels=PAGE_LABELS):
        """Value text per output field for one page (None where absent)."""
        out = {name: None for name in labels}
        if html is None:
            return out
        builder = TreeBuilder()
        builder.feed(html)
        builder.close()
        pending = dict(labels)
        for node in elements(builder.root):
            if not pending:
                break
            own = own_text(node)
            for name, label in list(pending.items()):
                if label in own:
                    del pending[name]
                    sib = next_sibling_element(node)
                    if sib is not None:
                        out[name] = " ".join(all_text(sib).split())
        return out

    return label_values


label_values = _make_label_values()


def page_values(html: Column, labels: Mapping[str, str] = PAGE_LABELS) -> Column:
    """Struct column of the value texts for ``labels`` (field -> label)."""
    names = list(labels)
    labels = dict(labels)
    schema = StructType([StructField(n, StringType()) for n in names])
    parse = _make_label_values()

    @F.pandas_udf(schema)
    def extract(pages: pd.Series) -> pd.DataFrame:
        rows = [parse(h, labels) for h in pages]
        return pd.DataFrame(rows, columns=names)

    return extract(html)
