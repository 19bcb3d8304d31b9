"""Personal data: exact patterns, joined by a semi-Markov conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers in
their usual form.  The random field looks at the places where other forms may stand, such as a phone
number without its country code or an address spelt with "at" and "dot".  It scores whole candidate
spans (their groups of digits, separators and check digit, not single characters), and dynamic
programming over spans of bounded length picks boundaries and kinds together.  It learns from what
the patterns find, also rewritten in such other forms.  Spans of the patterns always stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import bounded_sample

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 20_000
TRAINING_PLACES = 800
MOST_ATOMS = 24
# Digits of the shortest and of the longest item: a local phone number and a card.
FEWEST_DIGITS, MOST_DIGITS = 7, 19
MOST_FORMS = 100_000
NONE = "none"

# A look-behind keeps each pattern from trying every start inside a run that it can't match.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, str, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The patterns' spans, by start and then kind."""
    found, before, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > before and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, "email", domain.end()))
            before = domain.end()
        at = text.find("@", max(at + 1, before))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), "ip", m.end()))
        for m in CARD.finditer(text):
            digits = NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), "card", m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


# Places worth a closer look: groups of digits, and words joined by "at" and "dot".
AT, DOT = r"(?:[ ]?[\[(]at[\])][ ]?| at )", r"(?:[ ]?[\[(]dot[\])][ ]?| dot )"
DIGIT_PLACE = re.compile(r"(?<![\w.@+-])[+(]{0,2}[0-9][0-9 ().-]{5,}[0-9](?![\w@])")
SPELT_PLACE = re.compile(rf"(?<![\w.-])[\w.-]{{1,64}}{AT}[\w-]{{1,64}}(?:{DOT}[\w-]{{1,64}}){{1,8}}", re.IGNORECASE)
ATOM = re.compile(r"[0-9]+|[^\W0-9_]+|.", re.DOTALL)


def is_number(atom: str) -> bool:
    """Whether an atom is a run of the digits 0 to 9; other scripts' digits count as letters."""
    return "0" <= atom[0] <= "9"


def places(text: str) -> list[tuple[int, int]]:
    found = [m.span() for m in DIGIT_PLACE.finditer(text)] if DIGIT.search(text) else []
    if "dot" in text.lower():
        found += [m.span() for m in SPELT_PLACE.finditer(text)]
    return sorted(found)


def open_places(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """The places of ``text`` outside the ``taken`` spans, which come by start.

    What is left of a place beside such spans counts when it is a place by itself.
    """
    found, first = [], 0
    for start, end in places(text):
        while first < len(taken) and taken[first][2] <= start:
            first += 1
        at, k, parts = start, first, []
        while k < len(taken) and taken[k][0] < end:
            parts.append((at, taken[k][0]))
            at = max(at, taken[k][2])
            k += 1
        if at == start:
            found.append((start, end))
            continue
        for a, b in [*parts, (at, end)]:
            left = text[a:b].lstrip(" .-)")
            a = b - len(left)
            found += [(a + x, a + y) for x, y in places(left.rstrip(" .-("))]
    return sorted(set(found))


def span_features(atoms: list[str], start: int, end: int) -> list[str]:
    """Features of the whole span of atoms from ``start`` to ``end``."""
    span = atoms[start:end]
    digits = "".join(a for a in span if is_number(a))
    marks = {a for a in span if not a.isalnum()}
    groups = "-".join(str(len(a)) for a in span if is_number(a))
    words = [a.lower() for a in span if a.isalpha()]
    whole = f"{int(start == 0)}{int(end == len(atoms))}"
    features = [
        "any",
        f"shape={groups[:24]}{''.join(sorted(marks))}",
        f"digits={len(digits)}",
        f"groups={groups[:24]}",
        f"marks={''.join(sorted(marks))}",
        f"first={'9' if is_number(span[0]) else 'a' if span[0].isalpha() else span[0]}",
        f"whole={whole}",
    ]
    if len(digits) > 12:
        features.append(f"check={luhn(digits)}")
    if words:
        features.append(f"spelt={'at' in words}{'dot' in words}{words[-1] not in ('at', 'dot')}{whole}")
    return features


class SpanField:
    """A semi-Markov conditional random field; ``weights`` by (kind, feature)."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = defaultdict(float, weights or {})
        self.forms: dict[tuple, tuple[float, str]] = {}

    def candidates(self, atoms: list[str]) -> Iterator[tuple[int, int]]:
        """All spans that may be personal data, by their end.

        A candidate has 7 to 19 digits, or is spelt with "at" and "dot" in any case.
        """
        spelt = np.zeros((2, len(atoms) + 1), np.int64)
        for i, atom in enumerate(atoms):
            spelt[:, i + 1] = atom.lower() == "at", atom.lower() == "dot"
        ats, dots = np.cumsum(spelt, axis=1).tolist()
        digits = np.cumsum([0, *(len(a) if is_number(a) else 0 for a in atoms)]).tolist()
        for end in range(2, len(atoms) + 1):
            if atoms[end - 1] == " ":
                continue
            for start in range(max(0, end - MOST_ATOMS), end - 1):
                written = digits[end] - digits[start]
                if written < FEWEST_DIGITS and (ats[start] == ats[end] or dots[start] == dots[end]):
                    # Shorter spans have fewer of everything.
                    break
                if written <= MOST_DIGITS and atoms[start] != " ":
                    yield start, end

    @staticmethod
    def plain_feature(atom: str) -> tuple[str, str]:
        return NONE, f"digits={len(atom)}" if is_number(atom) else "word" if atom.isalpha() else "mark"

    def segments(self, atoms: list[str]) -> list[tuple[int, int, str, list[tuple[str, str]]]]:
        """All ways to take a piece of ``atoms``, by its end; what is not personal data is one atom at a time."""
        out = [(i, i + 1, NONE, [self.plain_feature(atom)]) for i, atom in enumerate(atoms)]
        for start, end in self.candidates(atoms):
            features = span_features(atoms, start, end)
            out += ((start, end, kind, [(kind, f) for f in features]) for kind in KINDS)
        return sorted(out, key=lambda s: s[1])

    def score(self, features: list[tuple[str, str]]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def best_kind(self, atoms: list[str], start: int, end: int) -> tuple[float, str]:
        """The best score of a candidate, and its kind; spans of the same form share the work."""
        span = atoms[start:end]
        digits = "".join(a for a in span if is_number(a))
        form = (start == 0, end == len(atoms), len(digits) > 12 and luhn(digits), *(len(a) if is_number(a) else a.lower() for a in span))
        if form not in self.forms:
            if len(self.forms) >= MOST_FORMS:
                self.forms.clear()
            features = span_features(atoms, start, end)
            self.forms[form] = max(((self.score([(k, f) for f in features]), k) for k in KINDS), key=lambda x: x[0])
        return self.forms[form]

    def decode(self, text: str) -> list[Span]:
        """The best way to cut ``text`` into spans; only spans of personal data are returned.

        One end is settled after the other, so memory grows with the text and not with its candidates.
        """
        atoms = ATOM.findall(text)
        best, back = [0.0], [(0, NONE)]
        waiting = self.candidates(atoms)
        start, end = next(waiting, (0, 0))
        for at, atom in enumerate(atoms, 1):
            top, came = best[at - 1] + self.score([self.plain_feature(atom)]), (at - 1, NONE)
            while end == at:
                score, kind = self.best_kind(atoms, start, end)
                if best[start] + score > top:
                    top, came = best[start] + score, (start, kind)
                start, end = next(waiting, (0, 0))
            best.append(top)
            back.append(came)
        edges = np.cumsum([0, *map(len, atoms)])
        found, end = [], len(atoms)
        while end:
            start, kind = back[end]
            if kind != NONE:
                found.append((int(edges[start]), kind, int(edges[end])))
            end = start
        return found[::-1]

    def train(self, examples: list[tuple[str, str]], rounds: int = 8, step: float = 0.5) -> None:
        """Gradient ascent on the likelihood of whole places ``(text, kind)``, where kind may be none."""
        laid = []
        for text, kind in examples:
            atoms = ATOM.findall(text)
            if kind == NONE or 1 < len(atoms) <= MOST_ATOMS:
                laid.append((len(atoms), kind, self.segments(atoms)))
        laid = [laid[i] for i in np.random.default_rng(2).permutation(len(laid))]
        slopes = defaultdict(float)  # squared, for a step of its own for each weight
        for _ in range(rounds):
            for size, gold, segments in laid:
                scores = [self.score(s[3]) for s in segments]
                ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
                ahead[0] = behind[size] = 0.0
                for (start, end, _, _), score in zip(segments, scores):
                    ahead[end] = np.logaddexp(ahead[end], ahead[start] + score)
                for (start, end, _, _), score in zip(reversed(segments), reversed(scores)):
                    behind[start] = np.logaddexp(behind[start], behind[end] + score)
                for (start, end, kind, features), score in zip(segments, scores):
                    expected = np.exp(ahead[start] + score + behind[end] - ahead[size])
                    right = kind == gold and (kind == NONE or end - start == size)
                    if abs(right - expected) > 1e-4:
                        for f in features:
                            slopes[f] += (right - expected) ** 2
                            self.weights[f] += step * (right - expected) / (0.1 + slopes[f]) ** 0.5
        self.weights = defaultdict(float, {k: v for k, v in self.weights.items() if abs(v) > 1e-3})
        self.forms.clear()


def other_forms(kind: str, found: str) -> list[str]:
    """Other ways in which people write the same item."""
    if kind == "email":
        name, _, host = found.partition("@")
        return [name + at + host.replace(".", dot) for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"))]
    if kind == "phone":
        rest = found.split(" ", 1)[-1] if " " in found else found[1:]
        return [found[1:], rest, re.sub(r"[ ()-]+", "-", rest).strip("-"), re.sub(r"[ ()-]+", ".", rest).strip(".")]
    return []


def ordinary_numbers(rows: int = 600) -> list[str]:
    """Invented dates, times, amounts and lists, which are nobody's personal data."""
    rng = np.random.default_rng(1)
    number = lambda low, high: int(rng.integers(low, high))
    out = []
    for _ in range(rows // 7):
        year, month, day = number(1800, 2100), number(1, 13), number(1, 32)
        out += [f"{year}-{month:02}-{day:02} {number(0, 24):02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + 1}"]
        out.append(" ".join(str(number(1, 1000)) for _ in range(number(4, 16))))
        out.append(" ".join(map(str, range(month, month + number(7, 16)))))
        out.append(f"{number(1, 1000)} {number(0, 1000):03} {number(0, 1000):03}")
        out.append(f"{number(10**15, 10**16)} {number(10**15, 10**16)}")
    return out


def train_field(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
    training_places: int = TRAINING_PLACES,
) -> SpanField:
    """A field trained on at most ``training_places`` distinct places of a bounded sample of ``docs``."""
    likely = docs.filter(F.col(text_column).rlike("[0-9@]"))
    sample = bounded_sample(likely, id_column, training_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                rows.update((text[a:b], kind) for a, kind, b in spans)
                taken = [(a, b) for a, _, b in spans]
                rows.update((text[a:b], NONE) for a, b in places(text) if all(b <= x or a >= y for x, y in taken))
            rows = [r for r in rows if len(r[0]) <= 100]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["place", "kind"])

    found = sample.select(text_column).mapInArrow(run, "place string, kind string").distinct()
    rows = found.orderBy(F.xxhash64("place"), "place", "kind").limit(training_places).collect()
    examples = [(r.place, r.kind) for r in rows]
    examples += [(form, kind) for place, kind in examples for form in other_forms(kind, place)]
    examples += [(number, NONE) for number in ordinary_numbers()]
    field = SpanField()
    field.train(examples)
    return field


def find_personal_data(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans."""
    base = pattern_spans(text)
    added = []
    for start, end in open_places(text, base):
        added += [(start + a, kind, start + b) for a, kind, b in field.decode(text[start:end])]
    return base, sorted({*base, *added}, key=lambda s: (s[0], KINDS.index(s[1])))


def personal_data(docs: DataFrame, field: SpanField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, base, spans)``, one row per row of ``docs``.

    ``base`` holds the patterns' spans and ``spans`` all of them, as ``(kind, start, end)`` by start,
    in code points, the end excluded.  A null text counts as empty and gives empty lists.  Repeated
    rows give repeated results; other columns are ignored; an empty table gives no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_personal_data(t or "", field) for t in batch.column(1).to_pylist()]
            lists = [[[{"kind": k, "start": a, "end": b} for a, k, b in f[i]] for f in found] for i in (0, 1)]
            columns = [batch.column(0), *(pa.array(x, pa.list_(span)) for x in lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    plain = docs.select(F.col(id_column).cast("long"), text_column)
    return plain.mapInArrow(run, f"doc_id long, base {spans}, spans {spans}")
