"""Personal data and secrets in texts, found and redacted by Spark expressions alone.

Four kinds have strict formats: e-mail addresses, IP addresses, payment cards and phone numbers. Beyond
them, generous generators propose candidates: runs that look like numbers, keys and bank accounts.
Evidence settles many of them: what is named before a candidate, how issuers begin their keys, and the
checksum of bank accounts. Boosted trees learn from the settled ones how personal data looks, and judge
the others by their looks alone. All candidates of the corpus that look alike are one row of training
data, weighted by their number, so training is small whatever the input's size. Candidates kept out of
training set the threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualcube.llm.tables import written

# Formats, as written for a scanner that never steps back: a run starts where the one before it or
# another character ends, which finds the same matches in time that grows with the text's length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")  # in the order that breaks ties

KEY_LIKE = r"[A-Za-z0-9_/+-]{12,}+={0,2}+"
NUMBER_LIKE = r"(?<![A-Za-z0-9])(?=[0-9](?:[\x20().-]{0,3}+[0-9]){6})[0-9]++(?![A-Za-z])(?:[\x20().-]{1,3}+[0-9]++(?![A-Za-z]))*+"
# Countries by the length of their bank account numbers (IBAN).
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "LC|MT|SC", 33: "RU",
}
ACCOUNT = r"(?<![A-Za-z0-9])(?:" + "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNTS.items()) + ")(?![A-Za-z0-9])"

# Evidence: what stands before a candidate, and forms that tell by themselves.
CREDENTIAL = r"(?i)(?:token|secret|password|passwd|pwd|(?:api|access|secret|private)[_ -]?key|auth(?:[a-z]*tion)?)[\"']?\s*[:=]\s*(?:bearer\s+)?[\"']?$"
CONTACT = (r"(?i)(?<!\p{L})(?:(?:tele|cell|mobile\s)?(?:phone|fon|fax)|t[eé]l(?:[eé]phone|[eé]fono)?|mobile?|m[oó]vil|handy|cell|call|whatsapp|ssn|social security|passport)"
           r"(?:[\s-]?(?:number|nummer|n[uú]mero|no|nr))?[\s.:#(]*$")
NEUTRAL = r"(?i)(?:[$€£#]|(?<!\p{L})(?:isbn|issn|doi|version|order|invoice|page|commit|revision|hash|checksum|md5|sha-?[0-9]*|uuid|usd|eur))[\s.:=\"'`]*$"
ISSUED_KEY = r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[oprsu]_[A-Za-z0-9]{30}|github_pat_|glpat-|xox[abeprs]-|sk-[A-Za-z0-9_-]{20}|[rs]k_live_|AIza[A-Za-z0-9_-]{35}$)"
DATE = r"^(?:(?:19|20)[0-9]{2}([.-]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([.-])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2})(?![0-9])"
LOOKS = ("shape", "digits", "length", "grouped", "quoted")
LEAST_PRECISION = 0.98

# Texts are searched in pieces of about 2,000 characters. A piece ends behind a character that no format above
# contains, or behind a small letter and a space, which none has in a row, so no match is ever cut.
PIECE = r"(?s).{2000}.*?(?:[^A-Za-z0-9._%+@/=()\x20-]|[a-z]\x20|\z)|.+"
CONTEXT = 24  # characters before a candidate that may tell what it is


def pieces(text: Column) -> Column:
    """``text`` in pieces: where each lies (``at``), what stands ``before`` it, and its ``text``."""
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast("array<struct<at:int,before:string,text:string>>").alias("pieces"))

    def add(done: Column, piece: Column) -> Column:
        one = F.struct(done["at"].alias("at"), done["before"].alias("before"), piece.alias("text"))
        return F.struct((done["at"] + F.length(piece)).alias("at"), F.right(piece, F.lit(CONTEXT)).alias("before"), F.concat(done["pieces"], F.array(one)).alias("pieces"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), nothing, add, lambda done: done["pieces"])


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, as ``start``, ``end`` (code points, end exclusive) and
    ``found``. The text between matches tells where they lie."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    pairs = F.filter(pairs, lambda p: p["found"].isNotNull())
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["gap"])
        end = start + F.length(p["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), p["found"].alias("found")))).alias("spans"))

    return F.aggregate(pairs, nothing, add, lambda done: done["spans"])


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check of payment card numbers: every second digit from the right counts double, as the sum
    of its own digits, and the total is a multiple of ten."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    value = lambda d: F.ascii(d) - ord("0")
    each = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda d, i: F.when(i % 2 == 1, F.get(doubled, value(d))).otherwise(value(d)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The check of bank account numbers: with its first four characters last and letters as 10 to 35,
    the number leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.array_remove(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), "")
    add = lambda rest, c: F.when(F.ascii(c) > ord("9"), (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - ord("0")) % 97)
    return F.aggregate(turned, F.lit(0), add) == 1


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def strict_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, cards and phone numbers, each kind from left to right; a match
    that fails its check is dropped. An array of ``start``, ``kind`` (its place in ``KINDS``), ``end``."""
    count = lambda s: F.length(digits_of(s["found"]))
    checks = {
        "email": (EMAIL, "@", lambda s: F.lit(True)),
        "ip": (IP, ".", lambda s: s["found"].rlike(rf"^{TO_255}(?:\.{TO_255}){{3}}$")),
        "card": (CARD, "", lambda s: F.when(count(s).between(14, 19), passes_luhn(digits_of(s["found"]))).otherwise(F.lit(False))),
        "phone": (PHONE, "+", lambda s: count(s).between(10, 15)),
    }
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = []
    for k, kind in enumerate(KINDS):
        pattern, mark, check = checks[kind]
        may = text.contains(mark) if kind == "email" else text.contains(mark) & text.rlike("[0-9]")
        found.append(F.when(may, _of_kind(F.filter(matches(text, pattern), check), k)).otherwise(none))
    return F.sort_array(F.concat(*found))


def candidates(text: Column, context: Column) -> Column:
    """What might be a secret or a number of personal data in ``text``, which ``context`` precedes: ``start``, ``end``, how it looks (small numbers for
    its shape, digits, length, whether it is grouped and quoted), ``sure`` (1: evidence says it is personal, 0: it
    is not, null: unclear) and ``held_out`` (1 for a quarter of all, by content)."""

    before_start = lambda s: F.right(F.concat(context, F.substring(text, F.lit(1), s["start"])), F.lit(CONTEXT))

    def look(s: Column) -> Column:
        found, n = s["found"], F.length(s["found"])
        digits = F.length(digits_of(found))
        letters = F.length(F.regexp_replace(found, "[^A-Za-z]", ""))
        before = before_start(s)
        quoted = before.rlike("[\"'`]$")
        # A plain word after "token:" is prose, unless it is quoted.
        named = before.rlike(CREDENTIAL) & ((digits > 0) | quoted | found.rlike("[a-z][A-Z]|[_/+=]"))
        sure = F.when(found.rlike(ISSUED_KEY) | named, 1).when(found.rlike(f"^{ACCOUNT}$") & passes_mod_97(found), 1) \
            .when((digits == 0) | before.rlike(NEUTRAL) | (letters == 0) & found.rlike(DATE), 0).when((letters == 0) & before.rlike(CONTACT), 1)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.when(letters == 0, 0).when(digits == 0, 1).when(found.rlike("^[0-9a-fA-F]+$"), 2).otherwise(3).alias("shape"),
            F.when(digits < 4, 0).when(digits < 7, 1).when(digits < 10, 2).when(digits < 14, 3).when(digits < 20, 4).otherwise(5).alias("digits"),
            F.when(n < 16, 0).when(n < 24, 1).when(n < 48, 2).otherwise(3).alias("length"),
            F.when(found.rlike("[^A-Za-z0-9]"), 1).otherwise(0).alias("grouped"), F.when(quoted, 1).otherwise(0).alias("quoted"),
            sure.alias("sure"), F.when(F.crc32(found.cast("binary")) % 4 == 0, 1).otherwise(0).alias("held_out"))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    after_name = lambda s: F.right(before_start(s), F.lit(4)).rlike("[:=]|(?i)rer\\s$")
    keys = F.filter(matches(text, KEY_LIKE), lambda s: s["found"].rlike("[A-Za-z]") & (s["found"].rlike("[0-9]") | after_name(s)))
    numbers = F.when(text.rlike("[0-9]"), matches(text, NUMBER_LIKE)).otherwise(none)
    accounts = F.when(text.rlike("[A-Z]{2}[0-9]{2}"), matches(text, ACCOUNT)).otherwise(none)
    return F.when(text.rlike("[0-9:=]"), F.transform(F.concat(keys, numbers, accounts), look)) \
        .otherwise(F.array().cast("array<struct<start:int,end:int,shape:int,digits:int,length:int,grouped:int,quoted:int,sure:int,held_out:int>>"))


def _within(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def examined(text: Column) -> Column:
    """The ``pieces`` of a text (null counts as empty) with their ``strict`` spans and ``candidates``."""
    return F.transform(pieces(F.coalesce(text, F.lit(""))), lambda p: F.struct(
        p["at"].alias("at"), p["text"].alias("text"), strict_spans(p["text"]).alias("strict"), candidates(p["text"], p["before"]).alias("candidates")))


def selected_looks(docs: DataFrame) -> list[tuple[int, ...]]:
    """The looks (values of ``LOOKS``) whose unclear candidates are selected.

    There are at most 4 * 6 * 4 * 2 * 2 looks. Boosted trees are trained on the counts of settled candidates
    clear of strict spans. The threshold is the lowest one that keeps the precision among those held out; looks
    that no settled candidate has are never selected."""
    settled = F.transform(examined(F.col("text")), lambda p: F.filter(p["candidates"], lambda c: c["sure"].isNotNull() & ~_within(c, p["strict"])))
    rows = docs.select(F.inline(F.flatten(settled))).groupBy(*LOOKS, "held_out", F.col("sure").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n"))
    rows = written(rows.coalesce(1), "personal_looks")
    taught = rows.where("held_out = 0")
    if taught.select("label").distinct().count() < 2:
        return []
    assembler = VectorAssembler(inputCols=list(LOOKS), outputCol="features")
    model = GBTClassifier(weightCol="n", maxIter=8, maxDepth=4, minInstancesPerNode=1, seed=1).fit(assembler.transform(taught))
    scored = model.transform(assembler.transform(rows)).withColumn("p", F.round(vector_to_array("probability")[1], 6))
    scored = scored.select(*LOOKS, "held_out", "label", "n", "p").collect()
    tested = [r for r in scored if r.held_out]

    def precision(least: float) -> float:
        above = [r for r in tested if r.p >= least]
        return sum(r.n * r.label for r in above) / sum(r.n for r in above)

    least = min((r.p for r in tested if r.p >= 0.5 and precision(r.p) >= LEAST_PRECISION), default=2.0)
    return sorted({tuple(r[name] for name in LOOKS) for r in scored if r.p >= least})


def _found(docs: DataFrame) -> Column:
    """The pieces of ``text`` with their ``strict`` spans and ``secrets``, by places within the piece."""
    looks = selected_looks(docs)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    code = lambda c: reduce(lambda total, name: total * 8 + c[name], LOOKS, F.lit(0))
    chosen = [reduce(lambda total, value: total * 8 + value, look, 0) for look in looks]
    personal = lambda c: F.coalesce(c["sure"] == 1, code(c).isin(chosen) if chosen else F.lit(False))
    free = lambda done, c: (F.size(done) == 0) | (F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) <= c["start"])

    def secrets(p: Column) -> Column:
        clear = F.filter(p["candidates"], lambda c: personal(c) & ~_within(c, p["strict"]))
        return F.aggregate(F.sort_array(_of_kind(clear, len(KINDS))), none, lambda done, c: F.when(free(done, c), F.concat(done, F.array(c))).otherwise(done))

    return F.transform(examined(F.col("text")), lambda p: F.struct(p["at"].alias("at"), p["text"].alias("text"), p["strict"].alias("strict"), secrets(p).alias("secrets")))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``; null counts as empty) and ``strict`` and ``secrets``: arrays of ``start``, ``kind``,
    ``end`` in order. Secrets are the candidates that evidence or their looks select, clear of strict spans and
    of each other. Columns with these names are replaced."""
    def placed(name: str) -> Column:
        moved = lambda p: F.transform(p[name], lambda s: F.struct((s["start"] + p["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + p["at"]).alias("end")))
        return F.flatten(F.transform("pieces", moved)).alias(name)

    row = F.struct(*docs.drop("strict", "secrets").columns).alias("row")
    return docs.select(row, _found(docs).alias("pieces")).select("row.*", placed("strict"), placed("secrets"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, (*KINDS, "secret")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[EMAIL]``; a null text stays null."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in (*KINDS, "secret")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def clean(p: Column) -> Column:
        def add(done: Column, s: Column) -> Column:
            # Spans of two kinds may overlap: the later one then only adds what the earlier left.
            gap = F.substring(p["text"], done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap, F.element_at(names, s["kind"] + 1)).alias("text"))

        rest = lambda done: F.concat(done["text"], F.substring(p["text"], done["at"] + 1, F.length(p["text"])))
        return F.aggregate(F.sort_array(F.concat(p["strict"], p["secrets"])), start, add, rest)

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(F.transform(_found(docs), clean), "")))
