"""Personal data in texts: patterns propose spans, checks confirm them, context scores them."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame

from vesseltrack.llm.batches import add_columns

#: Kinds in the order in which results list them. The first four are found by pattern and check
#: alone; the others need their check or context words as well.
KINDS = ("email", "ip", "card", "phone", "iban", "secret", "national_id", "local_phone")
BASE_KINDS = KINDS[:4]
#: Score from which a span is reported.
THRESHOLD = 0.5
#: Characters on either side of a span in which context words count.
CONTEXT_CHARS = 40

_LOCAL = "".join(map(chr, range(48, 58))) + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits, so the look-behinds only save time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|[A-Za-z0-9]{20,128})(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9-])")
_HAS_DIGIT = re.compile(r"[0-9]")

#: Base score of a span whose pattern and check agree, and the words nearby that raise it.
_CONTEXT = {
    "iban": (0.8, r"iban|account|konto|compte|cuenta|bank"),
    "secret": (0.2, r"token|secret|api.?key|access.?key|password|passwd|credential"),
    "national_id": (0.3, r"ssn|social security|national id|steuer|ausweis|dni|passport"),
    "local_phone": (0.2, r"phone|telefon|tel[.:]|t[ée]l[ée]phone|tel[ée]fono|mobile|handy|fax|call"),
}
_CONTEXT = {kind: (base, re.compile(rf"(?<![a-z])(?:{words})", re.I)) for kind, (base, words) in _CONTEXT.items()}
CONTEXT_BONUS = 0.4


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers: every second digit from the right is doubled."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Checksum of international bank account numbers: country and check digits go to the end,
    letters count from 10, and the remainder by 97 is 1."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """Addresses, found from their @ signs: the longest run of allowed characters before it
    that no earlier address has used, and a dotted domain after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at] if at - done < 400 else text[at - 400:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local == 400:  # a longer run; look at all of it
            local = at - done - len(text[done:at].rstrip(_LOCAL))
        domain = local and _DOMAIN.match(text, at)
        if domain:
            yield at - local, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _count_digits(s: str) -> int:
    return sum("0" <= c <= "9" for c in s)


def _contextual(text: str, kind: str, start: int, end: int) -> float:
    base, words = _CONTEXT[kind]
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    return base + CONTEXT_BONUS * bool(words.search(near))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of personal data by kind and start, in code points.

    Matches of the first four kinds that pass their check are always reported. A span of
    another kind must pass its check, score enough with its context, and not overlap them."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _HAS_DIGIT.search(text) is None:
        return found
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= _count_digits(m[0]) <= 15]
    taken = [(a, b) for _, a, b in found]
    more = [("iban", m) for m in _IBAN.finditer(text) if mod97(m[0])]
    more += [("secret", m) for m in _SECRET.finditer(text)
             if _HAS_DIGIT.search(m[0]) and not m[0].isdigit()]
    more += [("national_id", m) for m in _NATIONAL.finditer(text)]
    more += [("local_phone", m) for m in _LOCAL_PHONE.finditer(text) if 7 <= _count_digits(m[0]) <= 12]
    for kind, m in more:
        a, b = m.span()
        if _contextual(text, kind, a, b) >= THRESHOLD and not any(a < y and x < b for x, y in taken):
            found.append((kind, a, b))
            taken.append((a, b))
    return found


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Personal data in every whole text.

    Returns the ``keep`` columns, counts ``n_email, n_ip, n_card, n_phone``, ``base_sha256``
    (hex digest of those spans written ``kind:start:end`` and joined by commas) and ``spans``
    (all spans in the same form). Null and empty texts have none. Repeated rows stay."""
    def make(texts):
        out = []
        for t in texts:
            spans = find_spans(t.as_py() or "")
            base = [s for s in spans if s[0] in BASE_KINDS]
            out.append([sum(s[0] == k for s in base) for k in BASE_KINDS]
                       + [hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)])
        return list(map(list, zip(*out))) or [[]] * 6

    fields = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return add_columns(docs, text, fields, make, list(keep))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with all spans in ``text`` replaced; a null text stays null."""
    def make(texts):
        return [[None if t is None else redact(t, find_spans(t)) for t in texts.to_pylist()]]

    order = docs.columns
    return add_columns(docs, text, f"`{text}` string", make, order).select(*[f"`{c}`" for c in order])
