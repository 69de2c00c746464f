"""Replace personal data and secrets by consistent surrogates.

Mentions are found with one pattern; names found in a text are then replaced
wherever else they stand in it. Each distinct value gets one surrogate,
derived from a secret key and the value, so every mention of it in the corpus,
however it is punctuated, is replaced alike. A surrogate has the type and
format of its value: digits stay digits, cards and account numbers keep valid check
digits, names stay names of the same gender and script. Numbers whose check digits
are wrong are no cards or accounts and stay. A check over all values sees to
it that no two values share a surrogate and that no surrogate is a value that
really occurs; losers of a collision draw again, from longer surrogates where
the format leaves few.

Only built-in functions are used.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import let, stored

#: Common given names by script and gender.
GIVEN_NAMES = {
    "latin_female": "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabel Jennifer Jessica Julia Karen Laura Linda Lucia Maria Mary Patricia Sarah Sofia Sophie Susan Ursula".split(),
    "latin_male": "Alexander Andrew Antonio Carlos Charles Daniel David Diego Francisco George Henry Jacques James Jean John Joseph Juan Lucas Martin Michael Miguel Paul Peter Pierre Robert Thomas William Wolfgang".split(),
    "cyrillic_female": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic_male": "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
}
#: The names that stand in for them. None is in the lists above, so a surrogate is never taken for another person.
NEW_NAMES = {
    "latin_female": "Adele Agnes Bianca Bridget Cecilia Clara Daphne Edith Esther Felicia Flora Gloria Greta Helga Ingrid Irene Joyce Lydia Mabel Nora Olivia Petra Rosalind Ruth Sabina Stella Tamara Vera Wilma Yvonne".split(),
    "latin_male": "Adrian Albert Arthur Bernard Bruno Clement Conrad Dominic Edgar Ernest Felix Gilbert Gregor Harold Hugo Isaac Julian Leonard Magnus Norman Oscar Oswald Philip Quentin Ralph Rupert Sebastian Theodore Victor Walter".split(),
    "cyrillic_female": "Алла Валентина Вера Галина Дарья Жанна Зоя Людмила Нина Раиса".split(),
    "cyrillic_male": "Антон Борис Виктор Глеб Денис Егор Игорь Олег Павел Юрий".split(),
}
#: Words after a name that make it the name of a place or an institution.
PLACES = "Airport Avenue Boulevard Bridge Building Center Centre College Foundation Hospital Institute Library Memorial Museum Park Prize Road School Square Stadium Station Street Tower University".split()
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Господин Госпожа".split()
#: Phrases that a person's name follows, whatever the name is.
INTRODUCTIONS = ["name is", "I am", "I'm", "signed by", "written by", "je m'appelle", "Je m'appelle", "ich heiße", "Ich heiße", "me llamo", "Me llamo", "меня зовут", "Меня зовут"]
LATIN_SYLLABLES = "bar bel cor dal den far gal har kel lan mar nor pel quin ral sel tor val wen zan".split()
CYRILLIC_SYLLABLES = "бар вол гор дан жар зор кал лаз мар нор пав рад сел тар фед чер".split()
SURNAME_ENDS = {"latin": "ford ley man ner sen son ton wood".split(), "cyrillic": "ев енко ин ов ский ук".split(), "cyrillic_female": "ева ина ова ская".split()}

_any_given = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_name = r"\p{Lu}(?:\p{L}*\p{Ll}(?:[-’']\p{L}+)?|[’']\p{Lu}\p{L}+)"
_group = "[0-9A-Fa-f]{1,4}"
_octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind of mention looks like on its own, most specific first.
SHAPES = {
    "email": r"[\w.+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    "phone": r"0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|1[ .-]\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"{_octet}(?:\.{_octet}){{3}}",
    "ipv6": rf"(?:{_group}:){{7}}{_group}|(?=[A-Fa-f:]*\d)(?:{_group}:){{1,6}}(?::{_group}){{1,6}}",
}
#: Digits without a separator are a phone number only after a word that says so.
_called = r"(?=\d)(?<=[ :.])(?<=\b(?i:phone|tel|telephone|mobile|fax|call)[.:]{0,2} {0,2})\d{7,12}(?![\w@]|[.-]\d)"
# A plain word after a colon and a space is prose, as in "token: available".
_secret = r"""(?=[\w+/-])(?!(?<=: )[a-z]+(?:[\s.,;!?]|$))(?<=[=: "'])(?<=(?i:password|passwd|pwd|secret|secret_key|access_key|token|api_key|api-key|apikey)["']?[ ]{0,2}[=:][ ]{0,2}["']?)[\w+/=.-]{6,}"""
_place = rf"(?:{'|'.join(PLACES)})\b"
_given = rf"(?:{_any_given})(?= (?:\p{{Lu}}\. ?){{0,2}}{_name})(?! (?:\p{{Lu}}[\p{{L}}.]* ){{1,2}}{_place})"
_between = r"(?:|\p{Lu}\. |\p{Lu}\. ?\p{Lu}\. |\p{Lu}[\p{L}’'-]{1,14} )"
_title = rf"(?:{'|'.join(TITLES)})\.?"
# An introduction counts before a first and a last name only, as in "I am Priya Raman" but not "I am German".
_introduced = rf"(?<=\b(?:{'|'.join(INTRODUCTIONS)}) )(?={_name} {_name})|(?<=\b(?:{'|'.join(INTRODUCTIONS)}) \p{{Lu}}[\p{{L}}’'-]{{1,14}} )"
_surname = rf"(?=\p{{Lu}})(?<= )(?!{_place})(?:(?<=\b(?:{_any_given}|{_title}) {_between})|{_introduced}){_name}(?!\p{{L}}| {_place})"
PERSON = rf"\b{_given}|{_surname}"
#: Finds every mention; what surrounds a number keeps versions, dates and longer numbers out.
MENTION = rf"(?<![\w.+@-])(?:{'|'.join(SHAPES.values())})(?![\w@]|[.-]\d)|{_called}|{_secret}|{PERSON}"
#: Replacements of up to so many bytes are broadcast to the texts; beyond, texts and replacements are shuffled together.
MAX_BROADCAST_BYTES = 64 << 20
BY_DIGITS = ("card", "phone", "national_id")
#: From this attempt on, phone and identity numbers that found no free number of their length get longer ones.
LONGER_NUMBERS_FROM = 4
#: The kind of what looks like a number of a bank but has wrong check digits.
UNRELATED = "unrelated"


def kind_of(mention: Column) -> Column:
    """The kind of a mention: a shape above, a group of given names, ``surname``, ``secret`` or ``UNRELATED``."""
    digits = F.regexp_replace(mention, r"\D", "")
    wrong_card = mention.rlike(f"^(?:{SHAPES['card']})$") & (_with_check_digit(digits) != digits)
    wrong_iban = mention.rlike(f"^(?:{SHAPES['iban']})$") & (_remainder_of_iban(mention) != 1)
    kinds = F.when(wrong_card | wrong_iban, UNRELATED)
    for kind, shape in SHAPES.items():
        kinds = kinds.when(mention.rlike(f"^(?:{shape})$"), kind)
    for group, names in GIVEN_NAMES.items():
        kinds = kinds.when(mention.isin(names), group)
    return kinds.when(mention.rlike(r"^\d{7,12}$"), "phone").when(mention.rlike(f"^{_name}$"), "surname").otherwise("secret")


def value_of(kind: Column, mention: Column) -> Column:
    """What all mentions of one value share: the digits of a number (a phone's without the leading 1 of North America), an address in lower case."""
    digits = F.regexp_replace(F.regexp_replace(mention, r"\D", ""), r"^1(?=\d{10}$)", "")
    return F.when(kind.isin(*BY_DIGITS), digits).when(kind.isin("email", "ipv6"), F.lower(mention)).otherwise(mention)


def _draw(digest: Column, i: Column, n: int) -> Column:
    """A number below ``n`` from the ``i``-th byte pair of a hexadecimal digest."""
    return F.conv(F.substring(digest, (i % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int") % n


def _pick(digest: Column, i: int, options: list[str]) -> Column:
    return F.get(F.array(*[F.lit(x) for x in options]), _draw(digest, F.lit(i), len(options)))


def _scrambled(digest: Column, value: Column) -> Column:
    """``value`` with each ASCII letter and digit drawn anew within its class; other characters stay."""

    def drawn(c: Column, i: Column) -> Column:
        letter = lambda alphabet: F.substring(F.lit(alphabet), _draw(digest, i, len(alphabet)) + 1, F.lit(1))
        lower = F.when(value.rlike("^[0-9a-f]+$"), letter("abcdef")).otherwise(letter("abcdefghijklmnopqrstuvwxyz"))
        return F.when(c.rlike("[0-9]"), letter("0123456789")).when(c.rlike("[a-z]"), lower).when(c.rlike("[A-Z]"), letter("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _with_check_digit(number: Column) -> Column:
    """``number`` with its last digit set so that the card check (Luhn) holds."""
    body = F.reverse(F.split(F.substring(number, F.lit(1), F.length(number) - 1), ""))

    def weight(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 0, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(c.cast("int"))

    total = F.aggregate(F.transform(body, weight), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _remainder_of_iban(number: Column) -> Column:
    """The remainder by 97 of an account number, letters counting from 10 on; 1 if its check digits are right."""
    compact = F.replace(number, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4)), "")
    worth = F.transform(moved, lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(worth, F.lit(0), lambda left, x: (left * F.when(x > 9, 100).otherwise(10) + x) % 97)


def _with_iban_check(number: Column) -> Column:
    """``number`` with the two digits after its country set so that its check holds."""
    rest = F.substring(number, F.lit(5), F.length(number))
    blank = F.concat(F.substring(number, 1, 2), F.lit("00"), rest)
    return F.concat(F.substring(number, 1, 2), F.lpad((98 - _remainder_of_iban(blank)).cast("string"), 2, "0"), rest)


def draw_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate that ``key`` gives a value at this attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), kind, value), 512)

    def made(d: Column) -> Column:
        scrambled = _scrambled(d, value)
        kept = F.when(kind == "access_key", 4).when(kind == "iban", 2).when((kind == "phone") & value.startswith("0"), 2).when((kind == "phone") & (F.length(value) > 10), F.length(value) - 10).when(kind == "card", 1).otherwise(0)
        numbered = F.concat(F.substring(value, F.lit(1), kept), F.substring(scrambled, kept + 1, F.length(value)))
        # Short names and secrets have few others of their length, so each further attempt adds a character.
        added = F.substring(F.sha2(d, 256), 1, attempt)
        digits = F.concat(F.lit(""), *[_draw(d, F.lit(i), 10).cast("string") for i in range(LONGER_NUMBERS_FROM - 1, attempt)])
        host = _pick(d, 29, ["example.com", "example.net", "example.org"])
        address = F.concat_ws(".", F.lit("10"), *[_draw(d, F.lit(i), 256).cast("string") for i in range(3)])
        # The private block has 16 million addresses; later attempts use all others too.
        anywhere = F.concat_ws(".", *[_draw(d, F.lit(i), 254).cast("string") for i in range(4)])

        # The first draws are numbers kept for fiction (exchange 555).
        exchange = F.lit("555") if attempt == 0 else F.concat((2 + _draw(d, F.lit(28), 8)).cast("string"), F.substring(scrambled, 5, 2))
        phone = F.concat((2 + _draw(d, F.lit(27), 8)).cast("string"), F.substring(scrambled, 2, 2), exchange, F.substring(scrambled, 7, 4))

        def surname(syllables: list[str], ends: list[str]) -> Column:
            return F.initcap(F.concat(*[_pick(d, i, syllables) for i in range(2 + attempt)], _pick(d, 30, ends)))

        return (
            F.when(kind == "email", F.concat(_scrambled(d, F.substring_index(value, "@", 1)), added, F.lit("@"), host))
            .when(kind == "ip", address if attempt == 0 else anywhere)
            .when(kind == "card", _with_check_digit(numbered))
            .when(kind == "iban", let(numbered, _with_iban_check))
            .when(kind == "ipv6", F.concat(F.lit("2001:db8:"), F.regexp_replace(F.substring(F.sha2(d, 256), 1, 24), "(.{4})(?=.)", "$1:")))
            .when((kind == "phone") & (F.length(value) == 10) & ~value.startswith("0"), phone)
            .when(kind.isin("phone", "national_id"), F.concat(numbered, digits))
            .when((kind == "secret") & ~value.rlike("[A-Za-z0-9]"), F.substring(F.sha2(d, 512), F.lit(1), F.length(value) + attempt))
            .when(kind == "secret", F.concat(numbered, added))
            .when((kind == "surname") & value.rlike(r"^\p{IsCyrillic}.*[ая]$"), surname(CYRILLIC_SYLLABLES, SURNAME_ENDS["cyrillic_female"]))
            .when((kind == "surname") & value.rlike(r"^\p{IsCyrillic}"), surname(CYRILLIC_SYLLABLES, SURNAME_ENDS["cyrillic"]))
            .when(kind == "surname", surname(LATIN_SYLLABLES, SURNAME_ENDS["latin"]))
            .otherwise(numbered)
        )

    return let(digest, made)


def given_name_surrogate(value: Column, key: str) -> Column:
    """A new given name of the same group. The key puts the new names in an order, so known pairs do not tell the others."""
    pairs = []
    for group, names in GIVEN_NAMES.items():
        order = sorted(NEW_NAMES[group], key=lambda name: hashlib.sha256(f"{key}|{group}|{name}".encode()).digest())
        pairs += zip(names, order)
    return F.element_at(F.create_map(*[F.lit(name) for pair in pairs for name in pair]), value)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each row of ``values`` (distinct kind and value).

    Each round, a surrogate wanted by several values goes to the smallest of
    them, and to none if it is itself a value or was given out before; the others
    draw again until all are served.
    """
    groups = list(GIVEN_NAMES)
    done = [values.where(F.col("kind").isin(groups)).withColumn("surrogate", given_name_surrogate(F.col("value"), key))]
    open_values = values.where(~F.col("kind").isin(groups))
    taken = [open_values.select("kind", F.col("value").alias("surrogate"))]
    attempt = 0
    while True:
        drawn = open_values.withColumn("surrogate", draw_surrogate(F.col("kind"), F.col("value"), key, attempt))
        free = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("winner")).join(reduce(DataFrame.unionByName, taken), ["kind", "surrogate"], "left_anti")
        settled = stored(drawn.join(free, ["kind", "surrogate"], "left").withColumn("won", F.coalesce(F.col("value") == F.col("winner"), F.lit(False))), "surrogates")
        won = settled.where("won").select("kind", "value", "surrogate")
        done.append(won)
        taken.append(won.select("kind", "surrogate"))
        open_values = settled.where("not won").select("kind", "value")
        if open_values.isEmpty():
            return reduce(DataFrame.unionByName, done)
        attempt += 1


def _in_format(mention: Column, value: Column, surrogate: Column) -> Column:
    """``mention`` with the digits of ``value`` replaced by those of ``surrogate``; a country code before them stays, surplus digits follow."""
    digits = F.substring(surrogate, F.lit(1), F.length(value))

    def placed(c: Column, i: Column) -> Column:
        rest = F.length(F.regexp_replace(F.substring(mention, i + 1, F.length(mention)), r"\D", ""))
        at = F.length(digits) - rest + 1
        return F.when(c.rlike("[0-9]") & (at > 0), F.substring(digits, at, F.lit(1))).otherwise(c)

    return F.concat(F.array_join(F.transform(F.split(mention, ""), placed), ""), F.substring(surrogate, F.length(value) + 1, F.length(surrogate)))


def later_names(text: Column) -> Column:
    """What to add to the pattern of mentions so that it finds the names of a text's people wherever they stand in it."""
    names = F.sort_array(F.array_distinct(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0))), asc=False)
    pattern = lambda found: F.concat(F.lit(r"|(?<![\p{L}\p{N}_])(?:"), F.array_join(found, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return let(names, lambda found: F.when(F.size(found) > 0, pattern(found)).otherwise(""))


def replacements(docs: DataFrame, key: str) -> DataFrame:
    """Per text with a mention: doc_id, text_key (a hash of the text), later_names and the replacements in text order."""
    mention = F.col("mention")
    found = stored(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), later_names(F.col("text")).alias("later_names"))
        .select("doc_id", "text_key", "later_names", F.posexplode(F.regexp_extract_all("text", F.concat(F.lit(MENTION), "later_names"), F.lit(0))).alias("at", "mention"))
        .distinct()
        .withColumn("kind", kind_of(mention))
        .withColumn("value", value_of(F.col("kind"), mention)),
        "mentions",
    )
    surrogates = stored(assign_surrogates(stored(found.where(F.col("kind") != UNRELATED).select("kind", "value").distinct(), "values"), key), "surrogates")
    by_digits = F.col("kind").isin(*BY_DIGITS)
    new = F.when(by_digits, _in_format(mention, F.col("value"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    return (
        found.join(surrogates, ["kind", "value"], "left")
        .select("doc_id", "text_key", "later_names", "at", F.when(F.col("kind") == UNRELATED, mention).otherwise(new).alias("new"))
        .groupBy("doc_id", "text_key", "later_names")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "new"))), lambda x: x["new"]).alias("replacements"))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every mention in ``text`` replaced; all columns and rows stay.

    A null or empty text stays as it is, repeated rows are changed alike, and a
    text without a mention is returned untouched.
    """
    changes = stored(replacements(docs, key), "replacements").withColumnsRenamed({"doc_id": "changed_id", "text_key": "changed_key"})
    size = changes.agg(F.sum(F.octet_length("later_names") + F.octet_length(F.array_join("replacements", "")) + 16 * F.size("replacements") + 64)).first()[0] or 0
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    same = whole["document"]["doc_id"].eqNullSafe(changes["changed_id"]) & (F.xxhash64(whole["document"]["text"]) == changes["changed_key"])
    gaps = F.split(F.col("document")["text"], F.concat(F.lit(MENTION), "later_names"), -1)
    rebuilt = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col("replacements"), i), F.lit("")))), "")
    text = F.when(F.col("replacements").isNull(), F.col("document")["text"]).otherwise(rebuilt)
    joined = whole.join(F.broadcast(changes) if size <= MAX_BROADCAST_BYTES else changes, same, "left")
    return joined.select(*[(text if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
