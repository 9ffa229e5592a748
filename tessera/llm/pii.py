"""Personal data in texts: patterns propose spans, checksums confirm them, context moves their score.

Everything here is column expressions, so texts never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern is written so that a failed attempt is not repeated from every later character of the same
# run: possessive repeats, and a start only where a run begins or the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SECRET = (r"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,200}|sk_live_[0-9A-Za-z]{16,64}|AIza[0-9A-Za-z_-]{35}"
          r"|-----BEGIN(?: [A-Z]{2,9}){0,2} PRIVATE KEY-----|[0-9a-f]{32,64})(?![A-Za-z0-9])")
# without a country code: 3-3-4 digits, a leading 0, or an 11-digit mobile number; not the rest of a longer number
LOCAL_PHONE = r"(?=[(0-9])(?<![0-9][()\x20./-]{0,3})(?:\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|\(?0[0-9]{1,4}\)?(?:[\x20./-]?[0-9]{2,4}){2,4}|1[3-9][0-9]{9})(?![0-9])"
# social security numbers, national ids of eight digits and a letter, and resident ids of 18 digits
IDENTITY = r"(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}-?[A-Z]|[0-9]{17}[0-9X])(?![0-9A-Za-z-])"
PASSWORD = r"(?<=[:=]\x20{0,1}[\x22']{0,1})[^\s\x22',;<>:=]{6,128}"  # any value; the name before it decides
# words before a span that make its kind more likely
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|correo|courriel)",
    "ip": r"(?i)\b(?:ip|host|server|address|login|client)",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|tarjeta|carte)",
    "phone": r"(?i)\b(?:tel|phone|mobile|cell|call|fax|handy|m[oó]vil|portable)|电话|手机",
    "iban": r"(?i)\b(?:iban|account|konto|cuenta|compte|bank)",
    "secret": r"(?i)(?:\b|_)(?:token|secret|key|password|passwd|auth|credential)",
    "identity": r"(?i)\b(?:ssn|social security|identity|id (?:card|number|no)|dni|nif|passport)|身份证",
    "password": r"(?i)(?:passwor[dt]|passwd|pwd|passphrase|contraseña|mot de passe|密码)[\x22']?\s?[:=]\x20?[\x22']?$",
}
CONTEXT["local_phone"] = CONTEXT["phone"]
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN, "secret": SECRET, "local_phone": LOCAL_PHONE, "identity": IDENTITY, "password": PASSWORD}
KINDS = list(PATTERNS)
BASE = KINDS[:4]
REACH = 40
_PART = 256
_SPAN = "array<struct<kind:string,start:int,end:int,term:string,before:string>>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _sums_before(sizes: Column) -> Column:
    """For each of some numbers the sum of those before it.

    A running sum copies its list at each step, so it is taken over parts of ``_PART`` numbers, and once over the parts."""
    running = lambda numbers: F.aggregate(numbers, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _PART).cast("int")), lambda k: running(F.slice(sizes, k * _PART + 1, F.lit(_PART))))
    return _let(parts, lambda own: F.flatten(F.zip_with(own, F.slice(running(F.transform(own, lambda p: F.element_at(p, -1))), F.lit(1), F.size(own)),
                                                        lambda p, before: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), lambda x: x + before))))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches as (kind, start, end, term, before), in code points, end exclusive.

    Splitting at the pattern gives the text between the matches, whose lengths add up to the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, term: F.struct(gap.alias("gap"), term.alias("term")))
    size = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["term"]), F.lit(0))

    def span(own: Column, starts: Column, pair: Column, at: Column) -> Column:
        begin, last = F.get(starts, at) + F.length(pair["gap"]), F.get(own, at - 1)
        # a word before the last match may speak for this one too
        near = F.concat(F.coalesce(F.right(F.concat(last["gap"], last["term"]), F.lit(REACH)), F.lit("")), F.right(pair["gap"], F.lit(REACH)))
        return F.struct(F.lit(kind).alias("kind"), begin.cast("int").alias("start"), (begin + F.length(pair["term"])).cast("int").alias("end"),
                        pair["term"].alias("term"), F.right(near, F.lit(REACH)).alias("before"))

    spans = _let(pairs, lambda own: _let(_let(F.transform(own, size), _sums_before), lambda starts: F.transform(own, lambda pair, at: span(own, starts, pair, at))))
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: s["term"].isNotNull())).otherwise(F.array().cast(_SPAN))


def _digits(term: Column) -> Column:
    return F.regexp_replace(term, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check: every second digit from the right counts double."""
    spread = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(F.filter(spread, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(term: Column) -> Column:
    """Whether an IBAN passes its check: moved to the end, with letters as 10 to 35, it leaves 1 over 97."""
    plain = F.regexp_replace(term, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    signs = F.filter(F.split(turned, ""), lambda c: c != "")
    return F.aggregate(signs, F.lit(0), lambda a, c: (a * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97) == 1


def identity_number(term: Column) -> Column:
    """How sure the form and the check sign of a personal number are, 0 to 1.

    A social security number has no check sign, only ranges that are never given out; a letter that stands for
    the rest over 23 is right by chance too often to do without a near word; a resident id also holds a date."""
    plain = F.regexp_replace(term, "-", "")
    letter = F.substr(F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), (F.left(plain, F.lit(8)).try_cast("int") % 23 + 1).cast("int"), F.lit(1))
    signs = F.filter(F.split(plain, ""), lambda c: c != "")
    rest = F.aggregate(signs, F.lit(0), lambda a, c: (a * 2 + F.when(c == "X", 10).otherwise(c.try_cast("int"))) % 11)
    return (F.when(term.rlike("^[0-9]{3}-"), F.when(term.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"), 0.3).otherwise(0.0))
            .when(F.length(plain) == 9, F.when(F.right(plain, F.lit(1)) == letter, 0.3).otherwise(0.0))
            .otherwise(F.when(plain.rlike("^[1-9][0-9]{5}(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])") & (rest == 1), 0.6).otherwise(0.0)))


def score(span: Column) -> Column:
    """How sure a span is, 0 to 1: the pattern gives a start, a checksum decides, a near word adds 0.4.

    What starts below 0.5 is believed only with such a word: hexadecimal secrets, phone numbers without a
    country code, most identity numbers, and passwords, which nothing but their name tells from other values."""
    kind, term, before = span["kind"], span["term"], span["before"]
    digits = _digits(term)
    size = F.length(digits)
    small = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
    near = F.lit(False)
    for name, words in CONTEXT.items():
        near = F.when(kind == name, before.rlike(words)).otherwise(near)
    start = (F.when(kind == "email", 0.6)
             .when(kind == "ip", F.when(term.rlike(small), 0.6).otherwise(0.0))
             .when(kind == "card", F.when(size.between(12, 19), F.when(luhn(digits), 0.6).otherwise(0.0)).otherwise(0.0))
             .when(kind == "phone", F.when(size.between(9, 15), 0.6).otherwise(0.0))
             .when(kind == "iban", F.when(mod97(term), 0.6).otherwise(0.0))
             .when(kind == "secret", F.when(term.rlike("^[0-9a-f]+$"), 0.3).otherwise(0.6))
             .when(kind == "local_phone", F.when(size.between(9, 12), 0.3).otherwise(0.0))
             .when(kind == "identity", identity_number(term))
             .otherwise(0.2))
    return _let(start, lambda own: F.when(own > 0, own + F.when(near, 0.4).otherwise(0.0)).otherwise(0.0))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then in the order of KINDS."""
    order = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.lit(KINDS), s["kind"]).alias("rank"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("name")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["name"]), ",")


def personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Return (doc_id, found) for every row of ``docs`` (doc_id, text): the spans of the whole text that score
    ``least`` or more, as (kind, start, end, term, before), with ``before`` the characters in front.

    E-mail addresses, IPv4 addresses, payment cards (Luhn), international phone numbers, bank accounts
    (mod 97), access keys, private keys and hexadecimal secrets, phone numbers without a country code,
    identity numbers, and passwords.  Spans of different kinds may overlap.  Null and empty texts have none;
    repeated rows and null doc_ids stay as they are; other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.concat(*(matches(F.col("text"), kind, p) for kind, p in PATTERNS.items()))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select("doc_id", F.filter(found, lambda s: score(s) >= least).alias("found"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of these four kinds' spans as
    kind:start:end, by start and kind, comma-joined) and spans (all spans, joined likewise)."""
    found = personal_data(docs)
    # the generator keeps the search in one place of the plan, so that no later column repeats it
    found = found.select("doc_id", F.explode(F.array("found")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("found", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
