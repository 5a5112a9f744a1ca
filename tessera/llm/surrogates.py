"""Replacing personal data with surrogates of the same kind and shape.

Detected entities (email addresses, phone, card, bank account and social security numbers, IP addresses, and names
after a form of address) are reduced to a plain value, so that "+1 (555) 010-2030" and "15550102030" are
one entity. A keyed hash turns each distinct value into another of its kind: digits stay digits, valid
card numbers stay valid, Latin and Cyrillic names keep their script, names keep their gender, and each mention keeps its own punctuation
and letter case. The same entity gets the same surrogate in every document.

A name is all that follows the forms of address: any number of capitalised words and initials in any script, with
capitals, hyphens and apostrophes inside them. Words like "von" and "de la" between them stay. Elsewhere in the same
text the name's words are replaced too, also without a form of address. "Dr Anna" is the Anna that others call Mrs.

Surrogates are checked over the whole corpus: where two entities drew the same one, or one that is
itself a real entity, the later draws again until none clash. Without the key the surrogates can't
be traced back.

Only texts that may hold entities are shuffled. Null texts stay null, texts without entities stay as
they are, other columns are kept, and rows with null or repeated ids are treated like others.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
import unicodedata
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_folder

FEMALE_FORMS = "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Госпожа"
MALE_FORMS = "Mr Sir Herr Monsieur Señor Sr Господин"
NEUTRAL_FORMS = "Dr Prof Mx"
_FORMS = "|".join(f"{FEMALE_FORMS} {MALE_FORMS} {NEUTRAL_FORMS}".split())
PARTICLES = "von van vom zu zur zum der den dem de del della dello di da do dos das du des la le los las y ter ten te af av bin ibn bint ben al el"


def _letters(wanted) -> str:
    """The letters and marks of all scripts whose Unicode category is ``wanted``, as ranges of a character class."""
    last, ranges = None, []
    # No later code point is a letter.
    for code in range(0x33480):
        if wanted(unicodedata.category(chr(code))):
            if last is None or code > last + 1:
                ranges.append([code, code])
            ranges[-1][1] = last = code
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges)


_SPACE = "[ \u00a0\u202f]"
_LETTER = f"[{_letters(lambda c: c[0] in 'LM')}]"
# Scripts without capitals can start a name with any letter.
_FIRST = f"[{_letters(lambda c: c in ('Lu', 'Lt', 'Lo'))}]"
# Not part of a name: "'s" and other short forms after it, and a next form of address. "I" and "A" alone are words.
_WORD = (rf"(?!(?:{_FORMS})(?!{_LETTER})){_FIRST}"
         rf"(?:{_LETTER}+|(?<![IA])|(?=['’.-])|(?={_SPACE}{_FIRST}))"
         rf"(?:(?:[-‐‑]|['’](?!(?i:s|d|ll|ve|re)(?!{_LETTER}))){_LETTER}+)*")
_PART = rf"(?:(?:{'|'.join(PARTICLES.split())}){_SPACE})*(?:(?:al|el|d|l|dell)[-'’])?{_WORD}"
_NAME = rf"{_PART}(?:(?:(?<!{_LETTER}{_LETTER})\.[-‐‑]?{_SPACE}?|{_SPACE}){_PART})*"
PATTERN = (
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<ipv6>(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[0-9A-Fa-f:]*[0-9][0-9A-Fa-f:]*)[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\w-]))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w))"
    rf"|(?<![A-Za-zÀ-ÿЀ-ӿ])(?P<form>(?:(?:{_FORMS})\.?{_SPACE})+)(?P<name>{_NAME})")
# What every entity contains, for Spark to set other texts aside cheaply: forms are tried at their first letters only.
_INITIALS = "".join(sorted({form[0] for form in _FORMS.split("|")}))
MAY_HOLD = rf"@|\d[\d .()-]{{5,}}\d|[A-Z]{{2}}\d\d ?[A-Z0-9]{{4}}|[0-9A-Fa-f]:[0-9A-Fa-f:]*:|(?=[{_INITIALS}])(?:{_FORMS})\.?{_SPACE}"

# Syllables that names are made of, by script, and the endings of given names by gender.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
             "cyrillic": "ба бе бо да де до га ка ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split()}
ENDINGS = {("latin", "f"): ["lia", "na", "ra", "ssa"], ("latin", "m"): ["lton", "rt", "nus", "rik"],
           ("latin", "n"): ["le", "ris", "lin", "ry"], ("latin", "s"): ["nson", "ller", "rman", "ndt"],
           ("cyrillic", "f"): ["лия", "на", "ра", "сса"], ("cyrillic", "m"): ["слав", "рт", "нис", "рик"],
           ("cyrillic", "n"): ["ля", "ня", "ша", "ся"], ("cyrillic", "s"): ["ненко", "вич", "рчук", "дзе"]}


def plain_values(match: re.Match) -> list[tuple[str, str, int, int]]:
    """The entities of one match: (kind, plain value, start, end). A name gives one per part."""
    kind = match.lastgroup
    if kind != "name":
        text = match.group(kind)
        if kind == "iban":
            text = text.replace(" ", "")
            if not _valid_account(text):
                return []
        plain = text.lower() if kind in ("email", "ip", "ipv6", "iban") else re.sub(r"\D", "", text)
        return [(kind, plain, match.start(kind), match.end(kind))]
    forms = re.findall(r"[^\s.]+", match.group("form"))
    gender = next((g for form in forms for g, known in (("f", FEMALE_FORMS), ("m", MALE_FORMS)) if form in known.split()), "n")
    # Words are told by what follows them, also after the name.
    words = re.compile(_WORD).finditer(match.string, match.start("name"))
    parts = list(takewhile(lambda word: word.start() < match.end("name"), words))
    found = []
    for i, part in enumerate(parts):
        script = "cyrillic" if "Ѐ" <= part.group()[0] <= "ӿ" else "latin"
        role = "s" if i == len(parts) - 1 else gender
        plain = unicodedata.normalize("NFC", part.group()).lower().replace("’", "'")
        found.append((f"name-{script}-{role}", plain, part.start(), part.end()))
    return found


def entities_of(pattern: re.Pattern, text: str) -> list[tuple[str, str, int, int]]:
    """All entities of a text, also the words of its names where no form of address stands before them."""
    found = [entity for match in pattern.finditer(text) for entity in plain_values(match)]
    names = {text[start:end]: (kind, plain) for kind, plain, start, end in reversed(found) if kind.startswith("name") and end > start + 1}
    if names:
        taken = {at for _, _, start, end in found for at in range(start, end)}
        words = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        for match in re.finditer(rf"(?<![\w@.-])(?:{words})(?![\w@])", text):
            if match.start() not in taken:
                found.append((*names[match.group()], *match.span()))
    return found


def _account_remainder(account: str) -> int:
    """What an international account number leaves modulo 97, its country and check digits put last; 1 if valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _valid_account(account: str) -> bool:
    return 15 <= len(account) <= 34 and _account_remainder(account) == 1


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def draw(key: str, kind: str, plain: str, attempt: int) -> str:
    """The surrogate of a plain value: the same for the same key, kind, value and attempt."""
    seed = hmac.new(key.encode(), f"{kind}\0{plain}\0{attempt}".encode(), hashlib.sha512).digest()
    number = int.from_bytes(seed, "big")

    def pick(n: int) -> int:
        nonlocal number, seed
        if number < 1 << 64:
            seed = hmac.new(key.encode(), seed, hashlib.sha512).digest()
            number = number << 512 | int.from_bytes(seed, "big")
        number, chosen = divmod(number, n)
        return chosen

    if kind == "email":
        name, domain = plain.split("@", 1)
        letters = "".join(chr(97 + pick(26)) if c.isalpha() else str(pick(10)) if c.isdigit() else c for c in name)
        return f"{letters}{'x' * (attempt // 50)}@{'.'.join(['mail' + str(pick(1000)), 'example', domain.rsplit('.', 1)[1]])}"
    if kind == "ip":
        return ".".join(str(1 + pick(223 if i == 0 else 254)) for i in range(4))
    if kind == "ipv6":
        return re.sub(r"[0-9a-f]+", lambda group: f"{1 + pick(65535):x}", plain)
    if kind == "iban":
        body = "".join(str(pick(10)) if c.isdigit() else chr(97 + pick(26)) for c in plain[4:])
        return f"{plain[:2]}{98 - _account_remainder(plain[:2] + '00' + body):02d}{body}"
    if kind == "ssn":
        return "".join(str(1 + pick(8)) if i in (0, 4, 8) else str(pick(10)) for i in range(9))
    if kind == "card":
        digits = plain[0] + "".join(str(pick(10)) for _ in plain[1:-1])
        check = _check_digit(digits)
        valid = plain[-1] == _check_digit(plain[:-1])
        return digits + (check if valid else str((int(check) + 1 + pick(9)) % 10))
    if kind == "phone":
        fixed = max(0, len(plain) - 10)
        return plain[:fixed] + "".join(str(2 + pick(8) if i in (0, 3) else pick(10)) for i in range(len(plain) - fixed))
    _, script, role = kind.split("-")
    syllables = [SYLLABLES[script][pick(len(SYLLABLES[script]))] for _ in range(2 + attempt // 4)]
    return "".join(syllables) + ENDINGS[script, role][pick(4)]


def render(kind: str, mention: str, surrogate: str) -> str:
    """Write a surrogate the way the mention was written."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(surrogate)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    if kind == "iban":
        signs = iter(surrogate.upper())
        return "".join(c if c == " " else next(signs) for c in mention)
    if kind.startswith("name") and len(mention) == 1 and mention.isupper():
        return surrogate[0].upper()
    if mention.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if kind.startswith("name") else surrogate


def _mentions(flagged: DataFrame) -> DataFrame:
    """(text_key, salt, kind, plain, start, end) of every entity in texts that may hold some."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(PATTERN, re.ASCII)
        for batch in batches:
            rows = [(key, salt, *entity)
                    for key, salt, text in zip(*(batch.column(i).to_pylist() for i in range(3)))
                    for entity in entities_of(pattern, text)]
            columns = list(zip(*rows)) if rows else [()] * 6
            types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["text_key", "salt", "kind", "plain", "start", "end"])

    return flagged.select("text_key", "salt", "text").mapInArrow(
        work, "text_key string, salt int, kind string, plain string, start int, end int")


def _draw_all(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to (kind, plain, attempt) rows."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)))
            yield batch.append_column("surrogate", pa.array([draw(key, *row) for row in rows], pa.string()))

    return entities.select("kind", "plain", "attempt").mapInArrow(
        work, "kind string, plain string, attempt int, surrogate string")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, plain, surrogate) for distinct (kind, plain) rows: no surrogate twice, and none a real entity."""
    spark = entities.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = work_folder(spark, "surrogates")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    current = stored(_draw_all(entities.withColumn("attempt", F.lit(0)), key))
    real = current.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        # The earliest draw keeps a surrogate that several entities drew.
        owner = current.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "plain")).alias("owner"))
        checked = stored(current.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").select(
            "kind", "plain", "attempt", "surrogate",
            (F.col("real").isNotNull() | (F.col("owner.plain") != F.col("plain"))).alias("clash")))
        if not checked.where("clash").limit(1).count():
            return checked.select("kind", "plain", "surrogate")
        again = _draw_all(checked.where("clash").withColumn("attempt", F.col("attempt") + 1), key)
        current = stored(checked.where("not clash").drop("clash").unionByName(again))


def _same_person(entities: DataFrame) -> DataFrame:
    """Add ``known``, the kind to draw for: a given name without a gender takes the one it has elsewhere."""
    neutral = F.col("kind").rlike("^name-.*-n$")
    script = F.regexp_extract("kind", "^name-(.*)-[fmn]$", 1)
    gendered = entities.where(F.col("kind").rlike("^name-.*-[fm]$")).groupBy(script.alias("script"), "plain").agg(F.min("kind").alias("gendered"))
    return entities.withColumn("script", script).join(gendered, ["script", "plain"], "left") \
        .select("kind", "plain", F.coalesce(F.when(neutral, F.col("gendered")), "kind").alias("known"))


def replace_entities(documents: DataFrame, key: str | None = None, into: str = "n_entities") -> DataFrame:
    """``documents`` with every detected entity in ``text`` replaced, and their number in the column ``into``.

    Whoever has the key can test guesses against the surrogates, so it must stay secret. Runs with the same key give the
    same surrogates; without one, a fresh key is drawn and forgotten.
    """
    key = key or secrets.token_hex(32)
    documents = documents.drop(into)
    spark = documents.sparkSession
    may_hold = F.coalesce(F.col("text").rlike(MAY_HOLD), F.lit(False))
    # Copies of one text share their key; the salt spreads them over tasks.
    flagged = documents.where(may_hold).withColumn("_text_key", F.md5("text")) \
        .withColumn("_salt", F.pmod(F.xxhash64(*documents.columns), F.lit(16)).cast("int"))
    path = work_folder(spark, "entities")
    _mentions(flagged.select(F.col("_text_key").alias("text_key"), F.col("_salt").alias("salt"), "text")).distinct().write.parquet(path)
    mentions = spark.read.parquet(path)
    entities = _same_person(mentions.select("kind", "plain").distinct())
    drawn = assign_surrogates(entities.select(F.col("known").alias("kind"), "plain").distinct(), key)
    surrogates = entities.join(drawn.withColumnRenamed("kind", "known"), ["known", "plain"]).drop("known") \
        .withColumn("salt", F.explode(F.array(*map(F.lit, range(16)))))
    edits = mentions.join(surrogates, ["kind", "plain", "salt"]).groupBy(F.col("text_key").alias("_text_key"), F.col("salt").alias("_salt")) \
        .agg(F.collect_list(F.struct("start", "end", "kind", "surrogate")).alias("_edits"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, counts = [], []
            for text, edits in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                parts, done = [], 0
                for edit in sorted(edits or [], key=lambda e: e["start"]):
                    parts += [text[done:edit["start"]],
                              render(edit["kind"], text[edit["start"]:edit["end"]], edit["surrogate"])]
                    done = edit["end"]
                texts.append("".join(parts) + text[done:])
                counts.append(len(edits or []))
            yield batch.set_column(at, "text", pa.array(texts, pa.string())) \
                .set_column(batch.num_columns - 1, into, pa.array(counts, pa.int32()))

    edited = flagged.join(edits, ["_text_key", "_salt"], "left").select(*documents.columns, "_edits")
    schema = documents.withColumn(into, F.lit(0)).schema
    return documents.where(~may_hold).withColumn(into, F.lit(0)).unionByName(edited.mapInArrow(work, schema))


def private_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table with personal data replaced by surrogates."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return replace_entities(documents)
