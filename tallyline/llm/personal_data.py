"""Personal data and secrets in text: patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers, and secrets that
are named as such (token = "..."). Each of these is a node of the field, and so is each value that the patterns pass
over: other words with a digit or an @, phone numbers without a plus, addresses that are written out (joe [at] example
dot com), and cards or phones that run into the number beside them. What share of the different values of its shape
belongs to each kind, over all documents, is a node's own evidence. Neighbours, and values that repeat elsewhere in the
document in any spelling, share potentials. Loopy belief propagation settles on one labelling, which adds the spans. A
value that is known in one place is so found wherever it recurs, however common harmless words of its shape are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import work_root
from tallyline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("none", *KINDS)
SECRET = LABELS.index("secret")
UNKNOWN = -1
AGAIN = -2  # unknown too, but equal to a known value of the text

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that fails from its start fails from each later digit too, so runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)[\x20\"']{0,3}[:=][\x20\"']{0,3}([A-Za-z0-9+/_=-]{8,})")
# A phone number in groups of digits, with or without a plus.
_GROUPED = re.compile(r"(?<![0-9.+(-])\+?(?:[0-9]{1,3}[\x20.-])?\(?[0-9]{2,5}\)?(?:[\x20.-]{1,2}[0-9]{2,5}){1,4}(?![0-9])")
_AT = re.compile(r"(?i)\x20?[\[(]at[\])]\x20?|\x20at\x20")
_DOT = re.compile(r"(?i)\x20?[\[(](?:dot|\.)[\])]\x20?|\x20dot\x20")
_WRITTEN_OUT = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?i:{_AT.pattern[4:]})[A-Za-z0-9-]+(?:(?i:\.|{_DOT.pattern[4:]})[A-Za-z0-9-]+)+")
_NODE = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "\"'()[]{}<>,;:!?.=%$#&*|"


@dataclass(frozen=True)
class Field:
    """same, repeat, neighbour: log-odds that equal values of at least 8 characters, shorter ones, and adjacent
    ones share a label. floor: the least log chance that evidence gives a label; same outweighs it. least:
    chance from which a label becomes a span. rounds: of message passing at most."""

    same: float = 12.0
    floor: float = -7.0
    repeat: float = 3.0
    neighbour: float = 0.3
    least: float = 0.9
    rounds: int = 20


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL_CHARS:
            begin -= 1
        if begin < at and (m := _DOMAIN.match(text, at)):
            yield begin, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the four patterns find, sorted; kind is an index into KINDS."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def plain_form(value: str) -> str:
    """An address with its signs: joe [at] example dot com is joe@example.com."""
    return _DOT.sub(".", _AT.sub("@", value))


def shape(value: str) -> str:
    """What a value looks like, and whether numbers of its form pass their check.

    Values that differ in spelling only have one shape: a phone number has it with and without a plus, an address
    with and without brackets. Only where plain words stand for signs is the shape another, as in "look at example.com".
    """
    plain = plain_form(value)
    if "@" in plain:
        return f"{'address' if '@' in value or '[' in value or '(' in value else 'words'} {min(plain.count('.'), 4)}"
    digits = "".join(c for c in plain if "0" <= c <= "9")
    if not any(c.isalpha() for c in plain):
        groups = re.findall("[0-9]+", plain)
        if len(groups) == 4 and plain == ".".join(groups):
            return f"parts {all(len(g) < 4 and int(g) <= 255 for g in groups)}"
        if 14 <= len(digits) <= 19:
            return f"number {len(digits)} {luhn(digits)}"
        if len(groups) > 2:
            return "groups " + re.sub("[0-9]+", lambda m: str(len(m[0])), re.search(r"[0-9]+[^0-9]+[0-9]+[^0-9]+[0-9]+[^0-9]*$", plain)[0])
    kind = "digits" if len(digits) == len(plain) else "hex" if all(c in "0123456789abcdefABCDEF" for c in plain) else "letters" if plain.isalnum() else "mixed"
    return f"{kind} {min(len(plain), 40) // 4} {min(plain.count('.'), 4)}{'+' if plain[:1] == '+' else ''}"


def same_key(value: str) -> str:
    """Equal for values that differ in case, punctuation and spelling only; phone numbers count by their last 9 digits."""
    plain = plain_form(value).lower()
    key = "".join(c for c in plain if c.isalnum())
    if not key.isdecimal():
        return key
    return plain if plain.count(".") == 3 else f"phone {key[-9:]}" if 9 < len(key) < 14 else key


def _touching(spans: list[tuple[int, int, int]], inside: bool = False) -> Callable[[int, int], bool]:
    """Tells whether a part of the text overlaps one of the sorted spans or, with inside, lies within one."""
    begins = [s[0] for s in spans]
    furthest = list(accumulate((s[2] for s in spans), max))

    def test(start: int, end: int) -> bool:
        k = bisect_left(begins, start + 1 if inside else end)
        return k > 0 and (furthest[k - 1] >= end if inside else furthest[k - 1] > start)

    return test


def _other_spellings(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of phone numbers and written-out addresses between the known spans."""
    lower = text.lower()
    addresses = " dot " in lower or any(sign in lower for sign in ("[at]", "(at)"))
    begin = 0
    for start, end in [*((a, b) for a, _, b in known), (len(text), len(text))]:
        if start - begin >= 8:
            written = [m.span() for m in _WRITTEN_OUT.finditer(text, begin, start)] if addresses else []
            yield from written
            for m in _GROUPED.finditer(text, begin, start):
                if 9 < sum("0" <= c <= "9" for c in m[0]) < 16 and not any(a < m.end() and m.start() < b for a, b in written):
                    yield m.span()
        begin = max(begin, end)


def read_nodes(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int], list[str], list[int]]:
    """Start, end, content and label of each known span, each value in another spelling and each other word with a
    digit or an @. The label of those that aren't known is UNKNOWN or AGAIN."""
    covered = _touching(spans, inside=True)
    known = sorted([*spans, *((a, SECRET - 1, b) for a, b in (m.span(1) for m in _SECRET.finditer(text)) if not covered(a, b))])
    nodes = [(a, b, k + 1) for a, k, b in known]
    others = list(_other_spellings(text, known))
    nodes += [(a, b, UNKNOWN) for a, b in others]
    touched = _touching(sorted([*known, *((a, 0, b) for a, b in others)]))
    for m in _NODE.finditer(text):
        word = m[0]
        if not ("@" in word or any("0" <= c <= "9" for c in word)):
            continue
        core = word.strip(_EDGE)
        start = m.start() + word.index(core)
        if core and not touched(start, start + len(core)):
            nodes.append((start, start + len(core), UNKNOWN))
    nodes.sort()
    starts, ends, labels = ([n[i] for n in nodes] for i in range(3))
    contents = [text[a:b] for a, b, _ in nodes]
    known_keys = {same_key(c) for c, k in zip(contents, labels, strict=True) if k > 0}
    if known_keys:
        labels = [AGAIN if k < 0 and same_key(c) in known_keys else k for c, k in zip(contents, labels, strict=True)]
    return starts, ends, contents, labels


def propagate(own: np.ndarray, left: np.ndarray, right: np.ndarray, strength: np.ndarray, rounds: int) -> np.ndarray:
    """Marginals of labels over a graph whose links favour equal labels, by loopy belief propagation.

    own: (nodes, labels) log evidence. left, right, strength: the links."""
    source, target = np.concatenate([left, right]), np.concatenate([right, left])
    ratio = np.exp(np.concatenate([strength, strength]))[:, None] - 1
    back = np.concatenate([np.arange(len(left)) + len(left), np.arange(len(left))])
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        new = np.log(sent.sum(axis=1, keepdims=True) + ratio * sent)
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max(initial=0)
        messages = 0.5 * messages + 0.5 * new if change > 1 else new
        if change < 1e-4:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def text_graph(contents: list[str], starts: list[int], ends: list[int], labels: list[int], evidence: dict[str, np.ndarray],
               field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The own evidence of a text's nodes and their links: between adjacent ones, and from each repeated value to its
    first known place, or to its first if none is known.

    Equal values share their evidence, as repeating a value says nothing new about it.
    """
    keys = [same_key(c) for c in contents]
    times = Counter(keys)
    hub: dict[str, int] = {}
    for i, key in enumerate(keys):
        if key not in hub or labels[i] > 0 > labels[hub[key]]:
            hub[key] = i
    own = np.zeros((len(keys), len(LABELS)))
    left, right, strength = [], [], []
    for i, key in enumerate(keys):
        if labels[i] > 0:
            own[i] = np.where(np.arange(len(LABELS)) == labels[i], 0.0, -30.0)
        else:
            own[i] = evidence.get(shape(contents[i]), own[i]) / times[key]
        if i and 0 <= starts[i] - ends[i - 1] <= 3:
            left.append(i - 1), right.append(i), strength.append(field.neighbour)
        if hub[key] != i:
            left.append(hub[key]), right.append(i), strength.append(field.same if len(key) >= 8 else field.repeat)
    return own, np.array(left, dtype=int), np.array(right, dtype=int), np.array(strength)


def found_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, id) to the id, the pattern spans and the nodes of each text; most texts have neither."""
    node = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("content", pa.string()), ("shape", pa.string()), ("label", pa.int32())])
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        all_spans, all_nodes = [], []
        for value in batch.column(0):
            text = value.as_py() or ""
            spans = pattern_spans(text)
            nodes = read_nodes(text, spans)
            all_spans.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            all_nodes.append([{"start": a, "end": b, "content": c, "shape": shape(c), "label": k} for a, b, c, k in zip(*nodes, strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(all_spans, type=pa.list_(span)), pa.array(all_nodes, type=pa.list_(node))],
                                         names=["id", "patterns", "nodes"])


def labelled_batches(batches: Iterator[pa.RecordBatch], evidence: dict[str, np.ndarray], field: Field) -> Iterator[pa.RecordBatch]:
    """(id, pattern spans, nodes) to the id, the pattern spans, and all spans as (start, kind, end)."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        out = []
        for patterns, nodes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            spans = {(s["start"], s["kind"], s["end"]) for s in patterns}
            spans |= {(n["start"], SECRET - 1, n["end"]) for n in nodes if n["label"] == SECRET}
            if any(n["label"] < 0 for n in nodes):
                parts = [[n[k] for n in nodes] for k in ("content", "start", "end", "label")]
                chance = propagate(*text_graph(*parts, evidence, field), field.rounds)
                for n, p in zip(nodes, chance, strict=True):
                    if n["label"] < 0 and p.argmax() > 0 and p.max() >= field.least:
                        spans.add((n["start"], int(p.argmax()) - 1, n["end"]))
            out.append([{"start": a, "kind": k, "end": b} for a, k, b in sorted(spans)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, type=pa.list_(span))], names=["id", "patterns", "spans"])


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", field: Field = Field()) -> DataFrame:
    """(id, patterns, spans) of every document: what the patterns find, and that with what the field adds.

    Both are arrays of (start, kind, end), sorted, in code points, end exclusive; kind is an index
    into KINDS. A NULL text has no spans. NULL and repeated ids are kept row by row. An empty table
    gives an empty result.
    """
    work_root(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    spans = "array<struct<start: long, kind: int, end: long>>"
    found = documents.select(F.col(text_column).cast("string"), F.col(id_column)).mapInArrow(
        found_batches, f"id {kind}, patterns {spans}, nodes array<struct<start: long, end: long, content: string, shape: string, label: int>>").checkpoint()
    # A word's shape has at most a few hundred values, whatever the number of documents.
    # Different values are counted, not places, so that copies of a document and repeats within one carry no weight.
    counts = found.select(F.explode("nodes").alias("n")).where(F.col("n.label") != AGAIN).groupBy("n.shape", "n.label") \
        .agg(F.approx_count_distinct("n.content").alias("count")).collect()
    evidence: dict[str, np.ndarray] = {}
    for row in counts:
        evidence.setdefault(row["shape"], np.full(len(LABELS), 0.01))[max(row["label"], 0)] += row["count"]
    evidence = {name: np.maximum(np.log(n / n.sum()), field.floor) for name, n in evidence.items()}
    return found.mapInArrow(lambda batches: labelled_batches(batches, evidence, field), f"id {kind}, patterns {spans}, spans {spans}") \
        .withColumnRenamed("id", id_column)


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: how much the patterns find by kind, a digest of that, and all spans with their number."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    kinds = F.transform("patterns", lambda s: s["kind"])
    count = [(F.size("patterns") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *count, F.sha2(_written(F.col("patterns")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))
