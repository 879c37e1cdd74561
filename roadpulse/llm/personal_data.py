"""Detection of personal data by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans always stand.  Wider patterns propose further spans, for
which there are no labels.  Labelers of three sorts vote on each: regular
expressions on its shape, a gazetteer of words that announce such data, and
the context around it.  Expectation-maximisation estimates how reliable each
labeler is from how they agree, and the resulting probabilities train a
logistic span classifier, which makes the final decision.

Votes are small integers, so the corpus is reduced to counts per vote pattern
before anything is estimated; their number does not grow with the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tasks import add_columns
from roadpulse.session import new_run_dir

BASE_KINDS = ("email", "ip", "card", "phone")
PROPOSED_KINDS = ("account", "contact", "secret")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS_AND_DOTS = re.compile(r"[0-9]++(?:(?:\.[0-9]+){3})?")  # takes whole runs, so long ones cost once
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str):
    """Matches around each @; the part before it reaches back to the last match at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(doubled[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans by strict kind, in code points, each kind's from left to right."""
    spans = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    if any(d in text for d in "0123456789"):
        for m in _DIGITS_AND_DOTS.finditer(text):
            parts = m[0].split(".")
            if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts):
                spans["ip"].append(m.span())
        for m in _CARD.finditer(text):
            digits = _NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans["card"].append(m.span())
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                spans["phone"].append(m.span())
    return spans


# Proposals: long digit groups, national phone numbers, and long keys of letters and digits.
_PROPOSALS = {
    "account": re.compile(r"(?<![A-Za-z0-9])[0-9](?:[ -]?[0-9]){11,33}(?![A-Za-z0-9])"),
    "contact": re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ -][0-9]{3,4}(?![0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+"),
}
# Words that announce personal data or credentials, in four languages.
_ANNOUNCING = {
    "account": "account card iban konto karte cuenta tarjeta compte carte number nummer número numéro",
    "contact": "phone tel telefon fax mobile handy teléfono móvil téléphone portable call contact",
    "secret": "token key secret password passwd passwort bearer auth api contraseña clave clé mot",
}
_ANNOUNCING = {kind: frozenset(words.split()) for kind, words in _ANNOUNCING.items()}
_WORD = re.compile(r"[^\W\d_]+")
# A labeler votes for (2), against (1) or abstains (0).
LABELERS = ("shape", "gazetteer", "context", "grouping")


def votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """The labelers' votes on one proposed span."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = sum(c in "0123456789" for c in span)
    if kind == "secret":
        shape = 2 if 4 * digits >= len(span) and digits < len(span) else 1
        grouping = 2 if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", span) else 1 if re.search(r"[-/_=+]{2}", span) else 0
    else:
        shape = 2 if (13 <= digits <= 19 if kind == "account" else 9 <= digits <= 12) else 1
        grouping = 1 if len(set(span) - set(" -")) < 4 else 2
    words = [w.lower() for w in _WORD.findall(before)[-3:]]
    gazetteer = 2 if _ANNOUNCING[kind].intersection(words) else 0
    context = 2 if before.rstrip(" \"'")[-1:] in ("=", ":") else 1 if re.search(r"[0-9]\s*$", before) else 0
    return shape, gazetteer, context, grouping


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover together, from left to right."""
    starts, ends = [], []
    for a, b in sorted(spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _proposed(text: str, strict: dict) -> list[tuple[str, int, int, int]]:
    """Proposed spans clear of the strict ones and of each other, with their votes as one number."""
    taken = [s for spans in strict.values() for s in spans]
    found = []
    for kind, pattern in _PROPOSALS.items():
        starts, ends = _joined(taken)
        for m in pattern.finditer(text):
            start, end = m.span()
            before = bisect_left(starts, end)  # stretches that begin before this span ends
            if (kind != "secret" or any(c in "0123456789" for c in m[0])) and not (
                    before and ends[before - 1] > start):
                found.append((kind, start, end, sum(
                    v * 3 ** i for i, v in enumerate(votes(kind, text, start, end)))))
        taken += [f[1:3] for f in found if f[0] == kind]
    return found


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a span is real, per vote pattern (rows: votes 0, 1, 2), without labels."""
    share = np.clip((patterns == 2).sum(1) / np.maximum((patterns > 0).sum(1), 1), 0.1, 0.9)
    for _ in range(rounds):
        mass = np.stack([counts * (1 - share), counts * share])
        # Per class and labeler: how often it votes 0, 1, 2, smoothed by one vote each.
        given = np.stack([[(m[:, None] * (patterns == v)).sum(0) + 1 for v in range(3)] for m in mass])
        given /= given.sum(1, keepdims=True)
        prior = (mass.sum(1) + 1) / (mass.sum() + 2)
        fit = np.log(prior)[:, None] + np.stack(
            [np.log(np.take_along_axis(g, patterns, 0)).sum(1) for g in given])
        share = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -50, 50)))
    return share


def train_classifier(patterns: np.ndarray, counts: np.ndarray, target: np.ndarray,
                     rounds: int = 500) -> np.ndarray:
    """Weights of a logistic model on each labeler's votes for and against; the last is the bias."""
    inputs = np.hstack([patterns == 2, patterns == 1, np.ones((len(patterns), 1))]).astype(float)
    weights, counts = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (counts * (guess - target)) + 1e-4 * weights)
    return weights


def accepted_patterns(spans: DataFrame) -> dict[str, list[int]]:
    """Vote patterns that the trained classifier accepts, by kind; spans: kind, votes."""
    counted = spans.groupBy("kind", "votes").count().collect()  # kinds x 3 ** labelers rows at most
    accepted = {}
    for kind in PROPOSED_KINDS:
        rows = [(r["votes"], r["count"]) for r in counted if r["kind"] == kind]
        if rows:
            codes, counts = map(np.array, zip(*rows, strict=True))
            patterns = codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3
            weights = train_classifier(patterns, counts, estimate_reliability(patterns, counts))
            inputs = np.hstack([patterns == 2, patterns == 1, np.ones((len(patterns), 1))])
            accepted[kind] = [int(c) for c in codes[inputs @ weights > 0]]
    return accepted


SPANS = "array<struct<kind:string,start:int,end:int,votes:int>>"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and the labelers' votes.

    Strict kinds come first (votes are null), then accepted proposals, each kind
    from left to right.  Null and empty texts have no spans.  An input column
    named spans is replaced.  The text is searched once; the result is kept in
    the shared work folder while the labelers are weighed.
    """
    def run(part):
        found = []
        for body in part.column(text).to_pylist():
            body = body or ""
            strict = strict_spans(body)
            found.append([(k, a, b, None) for k in BASE_KINDS for a, b in strict[k]] + _proposed(body, strict))
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.int32())])
        names = ("kind", "start", "end", "votes")
        return [pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], pa.list_(kind))]

    path = new_run_dir(docs.sparkSession, "personal-data")
    add_columns(docs, text, f"spans {SPANS}", run).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    proposed = found.select(F.explode("spans").alias("s")).select("s.*").filter("votes is not null")
    accepted = accepted_patterns(proposed)

    def stands(span):
        verdict = span["votes"].isNull()
        for kind, codes in accepted.items():
            verdict |= (span["kind"] == kind) & span["votes"].isin(codes)
        return F.coalesce(verdict, F.lit(False))

    return found.withColumn("spans", F.filter("spans", stands))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each found span of the text by its kind in square brackets; drops ``spans``.

    Where spans overlap, the text they cover together is replaced once.  A null
    text stays null.
    """
    def run(part):
        texts = []
        for body, spans in zip(part.column(text).to_pylist(), part.column("spans").to_pylist(), strict=True):
            if body is not None and spans:
                pieces, done = [], 0
                for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= done:
                        pieces += [body[done:s["start"]], f"[{s['kind']}]"]
                    done = max(done, s["end"])
                body = "".join([*pieces, body[done:]])
            texts.append(body)
        return [pa.array(texts, pa.string())]

    columns = [c for c in docs.columns if c != "spans"]
    return add_columns(docs, text, f"{text} string", run).select(columns)
