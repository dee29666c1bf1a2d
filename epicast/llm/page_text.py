"""Main text of web pages.

The main text of a page is told from its frame by a wrapper: the common form
of all pages of a host, a regular expression over elements without unions.
Pages with an article or main element and pages without one have a wrapper
each. It starts as the first page and is aligned with one page after another. Where the
streams of elements differ, elements that only some pages have become
optional, runs of like elements become one repeated element, and texts that
differ become slots. An element without a slot says the same on every page of
the host, so it belongs to the frame. Paragraphs and headings beside slots
always stay, however often their text recurs.

Where the markup names an article or main element, only text in there is main
text, and adverts, notices, comments and the like go by their names everywhere.

Every task folds its pages into the wrappers of each host, and these are
aligned in turn, so a host with a third of all pages sends one small row per
task.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicast.operators.joins import join_dimension
from epicast.session import ship_package
from epicast.sources.steps import saved

# Wrappers are sent to every task up to this size in all.
BROADCAST_BYTES = 64 << 20
# Hosts of which a task holds wrappers at once.
TASK_HOSTS = 20_000
# Share of a page's text that has to be its own for the rest to be its frame.
OWN_SHARE = 1 / 3

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_MARK = re.compile(r"\b(class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose id is the target of links to their heading.
_HEADED = frozenset("section h1 h2 h3 h4 h5 h6".split())
# Elements that hold others; a frame consists of such elements.
_HOLDERS = frozenset("article body center details div dl fieldset figure header html main ol section table tbody ul".split())
_RUNNING = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("head title nav footer aside form menu select button dialog iframe".split())
_ASIDE_MARK = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|sidebar|side|menu|nav|navigation|navbar|breadcrumbs?|footer|share|social|related|comments?|replies|disqus|newsletter|subscribe|search|login)(?:$|[\s_-])", re.I
)
# Marks inside an article: fewer, since its own elements have names too.
_INNER_MARK = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|cookies?|consent|notice|popup|modal|sidebar|navigation|navbar|breadcrumbs?|share|sharing|social|related|comments?|replies|disqus|newsletter|subscribe)(?:$|[\s_-])", re.I
)

# An element of a page: its name, its number on the page, and whether it is
# outside the main text.
Element = tuple[str, int, bool]


def _blocks_of(page: str) -> list[tuple[tuple[Element, ...], str]]:
    """Enclosing elements and text of every block of a page, in order.

    Unclosed elements end with the element around them, and a paragraph ends
    where the next block starts. Blocks outside the main text are left out.
    """
    blocks: list[tuple[tuple[Element, ...], str]] = []
    stack: list[Element] = []
    parts: list[str] = []

    def end() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(element for element in stack if element[0] in _BLOCKS), text))
        parts.clear()

    for number, match in enumerate(_TOKEN.finditer(page)):
        _, closing, name, attributes, text = match.groups()
        if text:
            if not any(aside for *_, aside in stack):
                parts.append(text)
            continue
        if not name:
            continue
        name = name.lower()
        if name in _BLOCKS:
            end()
        elif name == "br":
            parts.append(" ")
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    if any(inner in _BLOCKS for inner, *_ in stack[depth:]):
                        end()
                    del stack[depth:]
                    break
        elif name not in _VOID:
            if name in _BLOCKS:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == "p" or stack[depth][0] == name == "li":
                        del stack[depth:]
                        break
                    if stack[depth][0] in _BLOCKS:
                        break
            marks = " ".join(value for kind, value in _MARK.findall(attributes) if kind.lower() != "id" or name not in _HEADED) if attributes else ""
            inside = any(outer in ("article", "main") for outer, *_ in stack)
            named = (_INNER_MARK if inside or name in ("article", "main") else _ASIDE_MARK).search(marks) if marks and name not in ("html", "body") else None
            aside = name in _ASIDE or named is not None or (name == "header" and not inside)
            stack.append((name, number, aside))
    end()
    return blocks


def _in_article(path: tuple[Element, ...]) -> bool:
    """Whether a block lies inside an article or main element."""
    return any(name in ("article", "main") for name, *_ in path)


# A part of a wrapper: its kind, the hashes of the texts that all pages have in
# it, whether it has other texts too (a slot), the number of pages that have it
# (it is optional if some do not), whether it repeats, and its own parts.
Part = list


def _page_parts(blocks: list[tuple[tuple[Element, ...], str]]) -> tuple[Part, list[tuple[Part, ...]]]:
    """A page as a wrapper of itself, and the parts around each block."""
    root: Part = ["", [], False, 1, False, []]
    last: dict[int, Part] = {}
    around = []
    for path, text in blocks:
        parts = [root]
        for name, number, _ in path:
            if number not in last:
                last[number] = [name, [], False, 1, False, []]
                parts[-1][5].append(last[number])
            parts.append(last[number])
        parts[-1][1].append(blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest())
        around.append(tuple(parts))
    for part in reversed(last.values()):
        if part[0] in _HOLDERS:
            # holders are alike if both have running text or hold the same kinds of elements
            inner = {held[0].split("(")[0] for held in part[5]}
            part[0] += "(" + ("text" if inner & _RUNNING else " ".join(sorted(inner))) + ")"
    return root, around


def _folded(parts: list[Part]) -> list[Part]:
    """Turns every run of like parts into one repeated part."""
    out: list[Part] = []
    for part in parts:
        part = [part[0], sorted(set(part[1])), *part[2:5], _folded(part[5])]
        if out and out[-1][0] == part[0]:
            before = out[-1]
            texts, slot = sorted({*before[1], *part[1]}), before[2] or part[2]
            out[-1] = [part[0], texts, slot, max(before[3], part[3]), True, _folded(before[5] + part[5])]
        else:
            out.append(part)
    return out


def _pairs(left: list[Part], right: list[Part]) -> Iterator[tuple[Part | None, Part | None]]:
    """Aligns two streams of parts: each part on the right meets the next one
    of its kind on the left; parts without a partner come alone."""
    places: dict[str, list[int]] = {}
    for i in range(len(left) - 1, -1, -1):
        places.setdefault(left[i][0], []).append(i)
    at = 0
    for part in right:
        found = places.get(part[0], [])
        while found and found[-1] < at:
            found.pop()
        if found:
            yield from ((alone, None) for alone in left[at : found[-1]])
            at = found[-1] + 1
            yield left[at - 1], part
        else:
            yield None, part
    yield from ((alone, None) for alone in left[at:])


def _aligned(left: Part, right: Part) -> Part:
    """The wrapper of everything that either of two wrappers of a kind matches."""
    inner = [_aligned(a, b) if a and b else a or b for a, b in _pairs(left[5], right[5])]
    common = sorted(set(left[1]) & set(right[1]))
    slot = left[2] or right[2] or left[1] != right[1]
    return [left[0], common, slot, left[3] + right[3], left[4] or right[4], _folded(inner)]


def _has_slot(part: Part) -> bool:
    return part[2] or any(map(_has_slot, part[5]))


def _framed(page: list[Part], wrapper: list[Part], pages: int, frame: set[int]) -> None:
    """Collects the ids of the page's parts that belong to the host's frame:
    holders without a slot that most of the host's ``pages`` have."""
    runs: list[list[Part]] = []
    for part in page:
        if runs and runs[-1][0][0] == part[0]:
            runs[-1].append(part)
        else:
            runs.append([part])
    heads = {id(run[0]): run for run in runs}
    for known, head in _pairs(wrapper, [run[0] for run in runs]):
        if known and head:
            if head[0].split("(")[0] in _HOLDERS and known[3] > 1 and 2 * known[3] >= pages and not _has_slot(known):
                frame.update(map(id, heads[id(head)]))
            else:
                for part in heads[id(head)]:
                    _framed(part[5], known[5], pages, frame)


# The wrappers of a host's pages without and with an article, null if there are none.
Wrappers = list


def _merged(left: Wrappers, right: Wrappers) -> Wrappers:
    return [_aligned(a, b) if a and b else a or b for a, b in zip(left, right)]


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host and page -> the wrappers of each host over all of the task's pages."""
    known: dict[str, Wrappers] = {}

    def out() -> pa.RecordBatch:
        rows = [pa.array(list(known), pa.string()), pa.array([json.dumps(w) for w in known.values()], pa.string())]
        known.clear()
        return pa.record_batch(rows, names=["host", "wrapper"])

    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks = _blocks_of(page or "")
            if blocks:
                (wrapper,) = _folded([_page_parts(blocks)[0]])
                wrappers = [None, wrapper] if any(_in_article(path) for path, _ in blocks) else [wrapper, None]
                known[host] = _merged(known[host], wrappers) if host in known else wrappers
        if len(known) > TASK_HOSTS:
            yield out()
    yield out()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (its wrappers as JSON) of every host with text.

    ``pages`` has ``host`` and ``html``.
    """

    def joined(wrappers: pa.Table) -> pa.Table:
        host, found = wrappers["host"][0], sorted(wrappers["wrapper"].to_pylist())
        whole = json.loads(found[0])
        for wrapper in found[1:]:
            whole = _merged(whole, json.loads(wrapper))
        return pa.table([pa.array([host.as_py()], pa.string()), pa.array([json.dumps(whole)], pa.string())], names=["host", "wrapper"])

    partial = pages.select("host", "html").mapInArrow(_page_wrappers, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(joined, "host string, wrapper string")


def _chosen(page: str, wrapper: str | None) -> list[str]:
    """Texts of the main text's blocks.

    A page that would keep less than ``OWN_SHARE`` of its text is a near copy
    of others, whose common text is no frame, and keeps all.
    """
    blocks = _blocks_of(page)
    if not wrapper or not blocks:
        return [text for _, text in blocks]
    marked = [_in_article(path) for path, _ in blocks]
    has_article = any(marked)
    root, around = _page_parts(blocks)
    frame: set[int] = set()
    known = json.loads(wrapper)[has_article]
    _framed(root[5], known[5], known[3], frame)
    inside = [(text, parts) for (_, text), parts, mark in zip(blocks, around, marked) if mark or not has_article]
    texts = [text for text, _ in inside]
    own = [text for text, parts in inside if frame.isdisjoint(map(id, parts))]
    return own if sum(map(len, own)) >= OWN_SHARE * sum(map(len, texts)) else texts


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, url, page and wrapper of its host -> id, url and text."""
    for batch in batches:
        texts = ["\n\n".join(_chosen(page or "", wrapper)) for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col`` and ``text``.

    Blocks are joined by an empty line. A null or empty page has an empty
    text. Pages without a url share one wrapper. Repeated rows each get their
    own result.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    known = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    wrappers = saved(infer_wrappers(known), "wrappers").withColumnRenamed("host", "wrapped")
    size = wrappers.agg(F.avg(F.length("wrapper"))).first()[0] or 1
    types = dict(known.dtypes)
    found = join_dimension(known, wrappers, "host", "wrapped", "left", int(BROADCAST_BYTES / size)).select("id", "url", "html", "wrapper")
    found = found.mapInArrow(_main_text, f"id {types['id']}, url {types['url']}, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
