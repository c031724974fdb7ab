"""Keyed surrogates in place of personal data.

E-mail addresses, phone numbers, card and account numbers, IP addresses and names after a
title are replaced by others of the same form. Each character moves within its own class
(digits, vowels, consonants, accented letters, those of other scripts) by a step that depends on
the key and on what stands before it, so script, length, case and separators stay, and two
different originals never get the same surrogate. The same original gets the same
surrogate in every document, however it is spaced or capitalised. Names keep their title,
and common given names are exchanged for others of the same gender.

A surrogate could still be another person's real datum in the corpus. All originals are
therefore compared with all surrogates, and a clashing original takes the next step of the
key until none is left.

The kind of a datum stays, too: the country of phone and account numbers, the first digit
of cards, right check digits, private IP addresses. A name that stands after a title once is
replaced wherever the document repeats it or a part of it.

Everything is an expression of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottoflow.session import saved

# Letters exchange places within these classes.
CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àâäáãåæéèêëíìîïóòôöõøœúùûüýÿāăąēĕėęěĩīĭįōŏőũūŭůűųŷ",
    "çñłšžčřďťňćĉċđĝğġģĥħĵķĺļľńņŋŕŗśŝşţŧŵźżðþșț",
    "ßıĸŉſµ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψς",
    "аеёиоуыэюяіїєў",
    "бвгджзйклмнпрстфхцчшщъьґђјљњћџѓќѕ",
    "אבגדהוזחטיךכלםמןנסעףפץצקרשת",
    "ءآأؤإئابةتثجحخدذرزسشصضطظعغفقكلمنهوىي",
    "".join(map(chr, range(0x3041, 0x3097))),
    "".join(map(chr, range(0x30A1, 0x30FB))),
)
# Common given names by gender, exchanged for others of the same length.
GIVEN_NAMES = (
    tuple("""alice amelia amy ana angela anna barbara camille carmen caroline catherine charlotte chloé clara claire
    claudia elena elizabeth ella emily emma eva grace hannah helen ingrid isabel jane jennifer jessica julia karen
    laura linda lucía lucie margaret maria marie mary monika nicole olivia patricia petra rachel rebecca sabine sandra
    sarah sofia sophie susan susanne teresa ursula victoria""".split()),
    tuple("""adam alexander andrew antonio benjamin carlos charles christian daniel david diego edward éric felix
    fernando françois frank george hans henry hugo jack jacques james jean johann john jorge josé joseph juan karl
    klaus louis luis manuel mark martin matthew michael miguel oliver oscar patrick paul pedro peter philip pierre
    richard robert samuel stefan stephen thomas tobias victor william wolfgang""".split()),
)
_ALIKE = [[n for n in names if len(n) == length] for names in GIVEN_NAMES for length in sorted(set(map(len, names)))]
TITLES = "Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Sr|Sra"

EMAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)"
_DIGITS = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4}"
# Where a number ends because another one starts after a space.
_NEXT = rf"(?!{ADDRESS}|(?<= )(?:{_DIGITS}|\d{{3}}-\d{{3}}-\d{{4}})(?!\w| \d{{4}}(?!\d)))"
PHONE = (
    rf"(?<!\w)(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|(?!{ADDRESS})\d{{1,4}})|\(\d{{2,4}}\)|\d{{3}}(?=-\d{{3}}-\d{{4}}))"
    rf"(?:[ .-]?{_NEXT}\d{{2,4}}){{2,4}}(?!\w)"
)
NUMBER = rf"(?<![\w.])(?:{_DIGITS}|[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?{_NEXT}[A-Z0-9]{{1,3}})?)(?!\w)"
# A part of a name: an initial, or a word with hyphens and apostrophes but without a genitive 's.
_INNER = r"(?:-|['’](?!s(?!\p{L})))"
_PART = (
    rf"(?!(?:{TITLES})(?!\p{{L}}))\p{{Lu}}"
    rf"(?:\.(?= \p{{Lu}})|(?={_INNER}?\p{{L}})[\p{{L}}\p{{M}}]*+(?:{_INNER}[\p{{L}}\p{{M}}]++)*+)"
)
_PARTICLES = r"(?:(?:von|van|de|del|della|di|da|dos|du|al|bin|ibn) (?:(?:der|den|dem|la|las|los) )?)?"
# A name on its own, as it is looked up where no title stands before it.
WORD = rf"(?<![\p{{L}}\p{{M}}])\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:{_INNER}[\p{{L}}\p{{M}}]++)*+"
NAME = rf"(?<!\w)(?:{TITLES})\.? {_PARTICLES}{_PART}(?: {_PARTICLES}{_PART})*+"
# Calling codes have one, two or three digits.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# First numbers of addresses that are private or special, wholly or in part, and those whose second number decides.
SPECIAL = (0, 10, 100, 127, 169, 172, 192, 198, 203, *range(224, 256))
SECOND_DECIDES = (100, 169, 172, 192, 198, 203)
PUBLIC = tuple(n for n in range(256) if n not in SPECIAL)
PRIVATE = "|".join([EMAIL, ADDRESS, PHONE, NUMBER, NAME])


def _step(key: str, turn: Column, before: Column) -> Column:
    """A large number that depends on the key, the turn and the canonical text before."""
    return F.xxhash64(F.lit(key), turn, before).bitwiseAND((1 << 62) - 1)


def canonical(found: Column) -> Column:
    """An original without its spacing and capitals: letters and digits, dots and ``@``."""
    return F.regexp_replace(F.lower(found), r"[^\p{L}\p{N}@.]", "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _members(low: Column) -> Column:
    """The letters that a small letter exchanges places with; empty for other characters.

    Outside all classes these are the letters or digits of its kind among the 128 characters
    around it, which belong to one script with few exceptions.
    """
    first = F.ascii(low).bitwiseAND(~127)
    codes = F.transform(F.sequence(first, first + 127), lambda code: F.lpad(F.hex(code), 8, "0"))
    around = F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")
    other = F
    for kind in (r"\p{Ll}", r"\p{Lo}\p{Lm}", r"\p{N}", r"\p{Lu}\p{Lt}"):
        other = other.when(low.rlike(f"[{kind}]"), f"[^{kind}]|[{''.join(CLASSES)}]")
    out = F
    for members in CLASSES:
        out = out.when(F.instr(F.lit(members), low) > 0, F.lit(members))
    return out.otherwise(F.coalesce(F.regexp_replace(around, other, F.lit("")), F.lit("")))


def _moved(text: Column, key: str, turn: Column, context: Column) -> Column:
    """``text`` with every letter and digit moved within its class."""

    def move(letter: Column, at: Column) -> Column:
        before = F.concat(context, canonical(F.substring(text, F.lit(1), at)))
        # The small form of some letters has a mark of its own, as that of the Turkish dotted I.
        low = F.substring(F.lower(letter), 1, 1)

        def other(members: Column) -> Column:
            place = (F.instr(members, low) + _step(key, turn, before)) % F.length(members) + 1
            return F.when(members == "", letter).otherwise(F.substring(members, place.cast("int"), F.lit(1)))

        def cased(new: Column) -> Column:
            return F.when((letter == low) | (F.length(F.upper(new)) > 1), new).otherwise(F.upper(new))

        return _with(_with(_members(low), other), cased)

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _address(found: Column, key: str, turn: Column) -> Column:
    """An IP address of the same kind: private ones stay private, public ones public."""
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    first = F.get(octets, F.lit(0))
    public = F.array(*map(F.lit, PUBLIC))

    def moved(octet: Column, at: Column) -> Column:
        step = _step(key, turn, F.array_join(F.slice(octets, F.lit(1), at), "."))
        other = F.get(public, ((F.array_position(public, octet) + step) % len(PUBLIC)).cast("int"))
        stays = ((at == 0) & first.isin(*SPECIAL)) | ((at == 1) & first.isin(*SECOND_DECIDES))
        return F.when(stays, octet).when(at == 0, other).otherwise(((octet + step) % 256).cast("int"))

    return F.array_join(F.transform(octets, moved), ".")


def _card_digit(body: Column) -> Column:
    """The check digit that belongs to the digits before it (Luhn)."""
    digits = F.split(F.reverse(F.regexp_replace(body, r"\D", "")), "")
    weighed = F.transform(digits, lambda d, at: d.cast("int") * F.when(at % 2 == 0, 2).otherwise(1))
    total = F.aggregate(weighed, F.lit(0), lambda sum_, n: sum_ + n - F.when(n > 9, 9).otherwise(0))
    return (10 - total % 10) % 10


def _card(found: Column, key: str, turn: Column) -> Column:
    """A card number with the same first digit, whose check digit is as right or wrong as before."""
    first, body = F.left(found, F.lit(1)), F.substring(found, F.lit(1), F.length(found) - 1)
    off = F.right(found, F.lit(1)).cast("int") - _card_digit(body)
    new = F.concat(first, _moved(F.substring(body, F.lit(2), F.length(body)), key, turn, first))
    return _with(new, lambda start: F.concat(start, F.pmod(_card_digit(start) + off, F.lit(10)).cast("string")))


def _account_check(country: Column, account: Column) -> Column:
    """The two check digits of an account number, from 2 to 98 (ISO 13616)."""
    letters = F.split(F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00")), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(letters, F.lit(0), lambda r, c: (r * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return 98 - rest


def _account(found: Column, key: str, turn: Column) -> Column:
    """An account number of the same country, whose check digits are as right or wrong as before."""
    country, check, account = F.substring(found, 1, 2), F.substring(found, 3, 2), F.substring(found, F.lit(5), F.length(found))
    off = check.cast("int") - _account_check(country, account)

    def checked(new: Column) -> Column:
        digits = F.lpad((F.pmod(_account_check(country, new) - 2 + off, F.lit(97)) + 2).cast("string"), 2, "0")
        # No right number has these digits; they stay, so that different originals stay different.
        return F.concat(country, F.when(check.isin("00", "01", "99"), check).otherwise(digits), new)

    return _with(_moved(account, key, turn, country), checked)


def _name_parts(found: Column) -> Column:
    """The words of a name after its title."""
    return F.split(F.regexp_replace(found, rf"^(?:{TITLES})\.? ", ""), " ")


def surrogate(found: Column, key: str, turn: Column) -> Column:
    """The surrogate of one original; ``turn`` is 0 unless that clashed."""
    title = F.regexp_extract(found, rf"^(?:{TITLES})\.? ", 0)
    words = _name_parts(found)

    def part(word: Column, at: Column) -> Column:
        """Particles such as "von" stay. A rare given name keeps its last letter, which often tells the gender."""
        given = (at == 0) & (F.size(words) > 1) & (F.length(word) > 2)
        body = F.when(given, F.substring(word, F.lit(1), F.length(word) - 1)).otherwise(word)
        moved = F.concat(_moved(body, key, turn, F.lit("name")), F.when(given, F.right(word, F.lit(1))).otherwise(""))
        out = F.when(word == F.lower(word), word).otherwise(moved)
        for names in (alike for alike in _ALIKE if len(alike) > 1):
            place = F.array_position(F.array(*map(F.lit, names)), F.lower(word))
            ahead = _step(key, turn, F.lit("")) % (len(names) - 1)  # never back to the name itself
            other = F.get(F.array(*map(F.lit, names)), ((place + ahead) % len(names)).cast("int"))
            out = F.when((at == 0) & (place > 0), F.initcap(other)).otherwise(out)
        return out

    name = F.concat(title, F.array_join(F.transform(words, part), " "))
    code = F.regexp_extract(found, CALLING_CODE, 0)
    phone = F.concat(code, _moved(F.substring(found, F.length(code) + 1, F.length(found)), key, turn, code))
    return (
        F.when(found.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), _address(found, key, turn))
        .when(title != "", name)
        .when(found.contains("@"), F.concat(_moved(found, key, turn, F.lit("")), F.lit(".example")))
        .when(found.rlike(r"^(\d{13,19}|\d{4}([ -]\d{4}){3})$"), _card(found, key, turn))
        .when(found.rlike(r"^[A-Z]{2}\d{2}"), _account(found, key, turn))
        .otherwise(phone)
    )


def _with_mentions(kept: Column, names: Column, new_names: Column) -> Column:
    """Text between originals, with the names of the document replaced: ``text`` and their number ``n``."""
    words = F.regexp_extract_all(kept, F.lit(WORD), F.lit(0))
    new = F.transform(words, lambda w: F.get(new_names, F.array_position(names, w).cast("int") - 1))
    pieces = F.zip_with(F.split(kept, WORD), F.zip_with(new, words, lambda n, w: F.coalesce(n, w)),
                        lambda gap, w: F.concat(gap, F.coalesce(w, F.lit(""))))
    replaced = F.struct(F.array_join(pieces, "").alias("text"), F.size(F.array_compact(new)).alias("n"))
    return F.when(F.size(names) > 0, replaced).otherwise(F.struct(kept.alias("text"), F.lit(0).alias("n")))


def clashing(originals: DataFrame, key: str) -> DataFrame:
    """The originals whose first surrogate is taken, with the turn that gives them a free one.

    ``originals`` has distinct ``found`` values. Returns ``found, turn``, turn above 0.
    """
    known = originals.select(canonical("found").alias("taken")).distinct()
    settled, tried, turn = None, originals.select("found"), 0
    while True:
        made = tried.select("found", canonical(surrogate(F.col("found"), key, F.lit(turn))).alias("taken"))
        free = made.join(known, "taken", "left_anti")
        if turn:
            if settled is not None:
                free = free.join(settled.select("taken"), "taken", "left_anti")
            free = saved(free.select("found", "taken", F.lit(turn).alias("turn")), "surrogates_settled")
            settled = free if settled is None else settled.union(free)
            # A later turn can hit what the first turn gave to somebody else.
            first = originals.select(canonical(surrogate(F.col("found"), key, F.lit(0))).alias("taken"))
            settled = settled.join(first, "taken", "left_anti")
            left = tried.join(settled, "found", "left_anti")
        else:
            left = made.join(known, "taken", "left_semi").select("found")
        tried = saved(left, "surrogates_clashing")
        if tried.isEmpty():
            empty = tried.select("found", F.lit(0).alias("turn"))
            return empty if settled is None else settled.select("found", "turn")
        turn += 1


def replace_private_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with surrogates in place of personal data.

    Returns ``doc_id``, ``text`` and ``n_replaced``. ``key`` decides the surrogates; keep it
    secret. A NULL text stays NULL with nothing replaced. Repeated rows are all returned.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pattern = F.lit(PRIVATE)
    candidate = F.col("text").rlike(r"[0-9@]|(?:" + TITLES + r")\.? \p{L}")
    found = F.when(candidate, F.regexp_extract_all("text", pattern, F.lit(0)))
    rows = rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    originals = saved(rows.select(F.explode("found").alias("found")).distinct(), "surrogates_originals")
    turns = clashing(originals, key)
    if turns.isEmpty():
        turn_of = lambda _: F.lit(0)
    else:
        texts = rows.where(F.size("found") > 0).select(F.xxhash64("text").alias("mark"), F.explode("found").alias("found"))
        turns = texts.distinct().join(turns, "found").groupBy("mark")
        turns = saved(turns.agg(F.map_from_entries(F.collect_list(F.struct("found", "turn"))).alias("turns")), "surrogates_turns")
        rows = rows.withColumn("mark", F.xxhash64("text")).join(turns, "mark", "left")
        turn_of = lambda one: F.coalesce(F.try_element_at("turns", one), F.lit(0))
    rows = rows.withColumn("made", F.transform("found", lambda one: surrogate(one, key, turn_of(one))))

    # Names that stand after a title once are replaced wherever the document repeats them.
    titled = lambda column: F.flatten(F.transform(
        F.filter(F.arrays_zip("found", "made"), lambda one: one["found"].rlike(rf"^(?:{TITLES})\.? ")),
        lambda one: _name_parts(one[column]),
    ))
    parts = F.filter(F.arrays_zip(titled("found").alias("old"), titled("made").alias("new")), lambda p: p["old"].rlike(rf"^{WORD}$") & (F.length(p["old"]) > 1))
    rows = rows.withColumn("parts", parts)
    kept = F.transform(F.split("text", pattern), lambda piece: _with_mentions(piece, F.col("parts.old"), F.col("parts.new")))
    rows = rows.withColumn("kept", F.when(F.size("found") > 0, kept))
    pieces = F.zip_with("kept", "made", lambda piece, new: F.concat(piece["text"], F.coalesce(new, F.lit(""))))
    text = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    mentions = F.aggregate("kept", F.lit(0), lambda total, piece: total + piece["n"])
    number = F.size("found") + F.coalesce(mentions, F.lit(0))
    return rows.select("doc_id", text.alias("text"), number.cast("long").alias("n_replaced"))
