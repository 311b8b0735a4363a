"""Replace personal data in texts by made-up data of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and persons with a title are found by
pattern; so is every other mention, in the same text, of a person found by a title.  What a mention
stands for decides its replacement, not how it is written: a phone or card number is its digits, with
or without the country's prefix, and a person is a family name and given names, whatever the title.
Each of these gets one replacement, derived from a key, so that the same person stays the same person
everywhere and nobody without the key can tell who it was.  A replacement takes its mention's form:
digits for digits, separators in place, the same check sum, the same title, gender and script.  Should
two get one replacement, or a replacement be somebody's real value, all but one of them try again until
all are distinct.

All of this is DataFrame operations.  Only texts that hold personal data are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import shared_root

# Looking back, and at the next character first, spares most places in a text the longer comparisons.
# Groups that repeat without end do so possessively: the matcher would otherwise go one call deeper each time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# With the country's prefix; the area in brackets; an area that starts with 0; pairs of digits; North America.
PHONE = "(?=[+(0-9])(?:" + "|".join((
    r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9.])00[1-9][0-9]{0,2}[ .-])(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}",
    r"(?<![0-9])\([0-9]{2,5}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,5}){1,3}",
    r"(?<![0-9])(?<![0-9][.,-])0[1-9](?:[0-9]{0,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}|(?:[ .-][0-9]{2}){4})",
    r"(?<![0-9])(?<![0-9][.,-])(?:1[ .-])?[2-9][0-9]{2}(?:-[2-9][0-9]{2}-|\.[2-9][0-9]{2}\.| [2-9][0-9]{2} )[0-9]{4}",
)) + ")(?![0-9])"
# What comes before a subscriber's own number: the country's prefix, or the digit for calls within it.
PREFIX = (r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})0?"
          r"|0|1(?=[0-9]{10}$))")
CARD = r"(?=[0-9])(?<![0-9.])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
ADDRESS = r"(?=[0-9])(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"

MEN = (r"Mr|MR(?=\.)|Mister|Sir|Lord|Herrn?|[Mm]onsieur|[Ss]eñor|[Ss]ignore?|[Ss]enhor|[Гг]осподин|[Гг]-н|[Κκ]ύριος")
WOMEN = (r"Mrs|MRS|Ms|MS(?=\.)|Miss|Madam|Lady|Frau|[Mm]adame|Mme|[Mm]ademoiselle|Mlle|[Ss]eñor(?:it)?a|Sra|Srta|[Ss]ignora|[Ss]enhora|"
         "[Гг]оспожа|[Гг]-жа|[Κκ]υρία")
ANYONE = r"Mx|Dr|DR(?=\.)|Doctor|Prof|Professor|Rev|Reverend|[Дд]октор|[Пп]рофессор"
TITLES = rf"(?:(?:{MEN}|{WOMEN}|{ANYONE})(?:\.\s?|\s)){{1,3}}"
LETTER, GAP = r"[\p{L}\p{M}]", "[ \u00a0]"
NAME = rf"\p{{Lu}}{LETTER}*+(?:['’](?!(?:ll|re|ve)(?!{LETTER})){LETTER}{{2,}}+|-{LETTER}++)*+"
PARTICLES = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ter|ten|zu)" + GAP + ")*+"
PERSON = rf"(?=[DFHLMPRSmsГДПгдпΚκ])(?<!{LETTER}){TITLES}(?:(?:\p{{Lu}}\.|{NAME}){GAP}){{0,2}}{PARTICLES}{NAME}"
PATTERN = "|".join((EMAIL, PHONE, ADDRESS, CARD, PERSON))

# Given names by script and gender, and syllables of family names by script.
GIVEN = {
    "latin": ("Adam Bruno David Felix Hugo Jonas Leo Martin Oscar Paul Simon Victor".split(),
              "Alice Clara Diana Emma Helena Julia Laura Maria Nora Paula Sofia Vera".split()),
    "cyrillic": ("Антон Борис Виктор Глеб Денис Иван Максим Олег Павел Роман Семён Юрий".split(),
                 "Алла Вера Галина Дарья Елена Ирина Лидия Мария Нина Ольга Раиса Юлия".split()),
    "greek": ("Άγγελος Βασίλης Γιώργος Δημήτρης Ηλίας Κώστας Λάμπρος Μάριος Νίκος Πέτρος Σπύρος Φώτης".split(),
              "Άννα Βάσω Δήμητρα Ελένη Ζωή Ιωάννα Κατερίνα Λένα Μαρία Νίκη Σοφία Φωτεινή".split()),
}
SYLLABLES = {
    "latin": "bal der fin gor han kel lem mar nor pel ros tam ver wil zan".split(),
    "cyrillic": "бал дер фин гор лан кел лем мар нор пел рос там вер зан".split(),
    "greek": "βαλ δερ φιν γορ λαν κελ λεμ μαρ νορ πελ ροσ ταμ ζαν".split(),
}


MORE_DIGITS_AFTER = 8  # attempts: where short numbers are all taken, longer ones are left


def _numbers(value: Column, key: str, attempt: Column) -> Column:
    """Digest from which a replacement is drawn: 128 hexadecimal digits."""
    return F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), value, F.lit(key)), 512)


def _number(digest: Column, i: Column | int, below: int) -> Column:
    at = (F.lit(i) if isinstance(i, int) else i) * 4 % 124 + 1
    return (F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(items: list[str], number: Column) -> Column:
    return F.array(*map(F.lit, items))[number]


def _same_form(value: Column, digest: Column) -> Column:
    """Letters for letters and digits for digits; everything else stays."""
    letters = list("abcdefghijklmnopqrstuvwxyz")
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), _number(digest, i, 10).cast("string")).when(
        c.rlike("[a-z]"), _pick(letters, _number(digest, i, 26))).otherwise(c)), "")


def _check_sum(value: Column) -> Column:
    """The remainder that card numbers are tested by; 0 for valid ones."""
    digits = F.reverse(F.filter(F.split(value, ""), lambda c: c.rlike("[0-9]")))
    doubled = F.transform(digits, lambda c, i: F.when(
        i % 2 == 1, 2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda s, x: s + x) % 10


def _email(value: Column, digest: Column, attempt: Column) -> Column:
    more = F.when(attempt > 0, F.substring(digest, 100, 2 * 4)).otherwise("")  # short names run out of others
    return F.concat(_same_form(F.substring_index(value, "@", 1), digest), more, F.lit("@example."),
                    F.substring_index(value, ".", -1))


def _phone(value: Column, digest: Column, attempt: Column) -> Column:
    """A number that starts with none of the digits that prefixes start with."""
    first = (_number(digest, 30, 8) + 2).cast("string")
    more = F.repeat(F.lit("0"), F.floor(attempt / MORE_DIGITS_AFTER).cast("int"))
    return F.concat(F.lit("phone:"), first, _same_form(F.concat(F.substring(value, F.lit(8), F.length(value)), more), digest))


def _card(value: Column, digest: Column) -> Column:
    digits = F.substring_index(value, ":", -1)
    drawn = _same_form(F.substring(digits, F.lit(1), F.length(digits) - 1), digest)
    return F.concat(F.lit("card:"), drawn, F.pmod(
        _check_sum(digits) - _check_sum(F.concat(drawn, F.lit("0"))), F.lit(10)).cast("string"))


def _address(digest: Column, attempt: Column) -> Column:
    """An address in the range that is reserved for no use, or beyond all addresses if many are taken."""
    return F.concat_ws(".", (_number(digest, 0, 15) + 240 + 16 * F.least(F.floor(attempt / 8), F.lit(46))).cast("string"),
                       *[_number(digest, i, 256).cast("string") for i in (1, 2, 3)])


def _by_script(value: Column, of: dict[str, Column]) -> Column:
    return F.when(value.rlike(r"\p{IsCyrillic}"), of["cyrillic"]).when(
        value.rlike(r"\p{IsGreek}"), of["greek"]).otherwise(of["latin"])


def _name(value: Column, digest: Column, attempt: Column) -> Column:
    """A family name, or a man's given name; a woman's stands at the same place of its list.

    Names get longer with each attempt, so that they never run out.
    """
    def syllables(script: str, n: Column) -> Column:
        drawn = F.array(*[_pick(SYLLABLES[script], _number(digest, i, len(SYLLABLES[script]))) for i in range(1, 12)])
        return F.array_join(F.slice(drawn, F.lit(1), F.least(n, F.lit(11))), "")

    family = _by_script(value, {s: syllables(s, 3 + 2 * attempt) for s in SYLLABLES})
    given = _by_script(value, {s: F.concat(
        F.lower(_pick(GIVEN[s][0], _number(digest, 0, 12))),
        F.when(attempt > 0, F.concat(F.lit("-"), syllables(s, 1 + attempt))).otherwise("")) for s in SYLLABLES})
    return F.when(value.startswith("family:"), F.concat(F.lit("family:"), family)).otherwise(
        F.concat_ws(":", F.lit("given"), given, F.substring_index(value, ":", -1)))


def replacement(value: Column, key: str, attempt: Column) -> Column:
    """A made-up value of the same kind as ``value``, which is written as ``_parts`` writes it."""
    digest = _numbers(value, key, attempt)
    return F.when(value.contains("@"), _email(value, digest, attempt)).when(
        value.startswith("phone:"), _phone(value, digest, attempt)).when(
        value.startswith("card:"), _card(value, digest)).when(
        value.rlike("^[0-9]"), _address(digest, attempt)).otherwise(_name(value, digest, attempt))


def _part(value: Column, form: Column, lead: Column | None = None, woman: Column | None = None) -> Column:
    """What is replaced, how it is written here, what stays before it, and the gender if the title tells it."""
    return F.struct(value.alias("value"), form.alias("form"), (F.lit("") if lead is None else lead).alias("lead"),
                    (F.lit(None).cast("boolean") if woman is None else woman).alias("woman"))


def _subscriber(phone: Column) -> Column:
    """The digits of a phone number without any prefix."""
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9+]", ""), PREFIX, "")


def _person(mention: Column) -> Column:
    """A part for each given name and one for the family name, the last."""
    titles = F.regexp_extract(mention, f"^{TITLES}", 0)
    woman = F.when(titles.rlike(rf"(?<!{LETTER})(?:{WOMEN})[.\s]"), True).when(
        titles.rlike(rf"(?<!{LETTER})(?:{MEN})[.\s]"), False)
    names = F.regexp_extract_all(F.substring(mention, F.length(titles) + 1, F.length(mention)),
                                 F.lit(rf"{GAP}?{PARTICLES}[^ \u00a0]+"), F.lit(0))

    def plain(name: Column) -> Column:
        return F.lower(F.translate(F.regexp_replace(name, f"^{GAP}", ""), "\u00a0’", " '"))

    family = plain(F.element_at(names, -1))
    return F.transform(names, lambda name, i: _part(
        F.when(i == F.size(names) - 1, F.concat(F.lit("family:"), family)).otherwise(
            F.concat_ws(":", F.lit("given"), plain(name), family)),
        F.regexp_replace(name, f"^{GAP}", ""),
        F.concat(F.when(i == 0, titles).otherwise(""), F.regexp_extract(name, f"^{GAP}?", 0)), woman))


def _parts(mention: Column, known: Column) -> Column:
    """The parts of a mention that are replaced; ``known`` holds those of the text's persons."""
    plain = F.translate(mention, "’", "'")
    same = F.filter(known, lambda part: (part["form"] == plain) | (F.upper(part["form"]) == plain))
    digits = F.regexp_replace(mention, "[^0-9]", "")
    return F.when(mention.contains("@"), F.array(_part(F.lower(mention), mention))).when(
        F.size(same) > 0, F.transform(F.slice(same, 1, 1), lambda part: _part(
            part["value"], mention, woman=part["woman"]))).when(
        mention.rlike(f"^{TITLES}"), _person(mention)).when(
        mention.rlike(f"^{ADDRESS}$"), F.array(_part(mention, mention))).when(
        mention.rlike(f"^{PHONE}$"), F.array(_part(F.concat(F.lit("phone:"), _subscriber(mention)), mention))).otherwise(
        F.array(_part(F.concat(F.lit("card:"), digits), mention)))


def _written(value: Column, surrogate: Column, form: Column, woman: Column) -> Column:
    """``surrogate`` in the form of the mention of ``value`` that it replaces."""
    drawn, digits = F.substring_index(surrogate, ":", -1), F.regexp_replace(form, "[^0-9]", "")
    all_digits = F.concat(F.substring(digits, F.lit(1), F.length(digits) - F.length(F.substring_index(value, ":", -1))), drawn)
    number = F.array_join(F.zip_with(F.split(form, "[0-9]", -1), F.split(all_digits, ""),
                                     lambda between, digit: F.concat(F.coalesce(between, F.lit("")),
                                                                     F.coalesce(digit, F.lit("")))), "")
    name = F.split(surrogate, ":")[1]
    first = F.substring_index(name, "-", 1)
    men, women = ([n.lower() for s in GIVEN for n in GIVEN[s][i]] for i in (0, 1))
    hers = F.concat(_pick(women, F.array_position(F.array(*map(F.lit, men)), first).cast("int") - 1),
                    F.substring(name, F.length(first) + 1, F.length(name)))
    name = F.when(surrogate.startswith("given:") & woman, hers).otherwise(name)
    name = F.array_join(F.transform(F.split(name, "-"), F.initcap), "-")
    name = F.when(form.rlike(r"^\p{Lu}\.$"), F.regexp_replace(name, rf"(\p{{Lu}}){LETTER}+", "$1.")).when(
        form.rlike(r"^\p{Lu}[^\p{Ll}]+$"), F.upper(name)).otherwise(name)
    return F.when(surrogate.rlike("^(?:phone|card):"), number).when(
        surrogate.rlike("^(?:family|given):"), name).otherwise(surrogate)


def assign(values: DataFrame, key: str) -> DataFrame:
    """``value`` and its ``surrogate``, all distinct, for a column ``value`` of distinct values."""
    tried = values.select("value", F.lit(0).alias("attempt"))
    while True:
        drawn = tried.select("value", "attempt", replacement(F.col("value"), key, F.col("attempt")).alias("surrogate")
                             ).checkpoint()
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n"))
        real = drawn.select(F.col("value").alias("surrogate"))
        taken = first.where("n > 1").select("surrogate", "first").unionByName(
            first.join(real, "surrogate", "left_semi").select("surrogate", F.lit(None).cast("string").alias("first"))
        ).groupBy("surrogate").agg(F.min("first").alias("first"), F.count_if(F.col("first").isNull()).alias("real"))
        again = drawn.join(taken, "surrogate").where(
            (F.col("real") > 0) | (F.col("value") != F.col("first")))
        if again.isEmpty():
            return drawn.select("value", "surrogate")
        tried = drawn.join(again.select("value", F.lit(1).alias("more")), "value", "left").select(
            "value", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))


def _rank(part: Column) -> Column:
    return F.when(part["value"].startswith("family:"), 0).otherwise(2) + part["woman"].isNull().cast("int")


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced; all else stays, repeated rows too.

    A null text stays null.  Persons are found by their titles.  Once found, their names are replaced
    wherever they stand in the text as words of their own, even where they mean something else.
    """
    shared_root(docs.sparkSession)
    text = F.col(f"row.{text_column}")
    rows = docs.select(F.struct("*").alias("row"))  # keeps the table's own column names out of the way
    private = F.coalesce(text.rlike(PATTERN), F.lit(False))
    holding = rows.where(private).withColumn("digest", F.sha2(text, 256))

    titled = F.filter(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), lambda m: m.rlike(f"^{TITLES}") & ~m.contains("@"))
    known = F.filter(F.flatten(F.transform(titled, _person)), lambda part: ~part["form"].rlike(r"^.\.?$"))
    known = F.transform(known, lambda part: part.withField("form", F.translate(part["form"], "’", "'")))
    # Family names first, and those whose title tells the gender.
    known = F.array_sort(known, lambda a, b: F.when(_rank(a) < _rank(b), -1).when(_rank(a) > _rank(b), 1).otherwise(0))
    names = F.array_union("known.form", F.transform("known.form", F.upper))
    names = F.array_sort(names, lambda a, b: F.length(b) - F.length(a))  # the longest that fits counts
    also = F.when(F.size("known") > 0, F.concat(
        F.lit(f"|(?<!{LETTER})(?:"), F.replace(F.array_join(names, "|"), F.lit("'"), F.lit("['’]")), F.lit(f")(?!{LETTER})"))).otherwise("")
    mentions = F.regexp_extract_all(text, F.concat(F.lit(PATTERN), F.col("also")), F.lit(0))
    found = holding.dropDuplicates(["digest"]).withColumn("known", known).withColumn("also", also).select(
        "digest", "also", "known", F.posexplode(mentions).alias("at", "mention")).select(
        "digest", "also", "at", F.posexplode(_parts(F.col("mention"), F.col("known"))).alias("part", "of")).select(
        "digest", "also", "at", "part", "of.*").checkpoint()
    # A title that tells the gender tells it for all mentions of the same person.
    genders = found.where("woman is not null").groupBy("value").agg(F.max("woman").alias("known_woman"))
    surrogates = assign(found.select("value").distinct(), key).join(genders, "value", "left")
    woman = F.coalesce("woman", "known_woman", F.crc32(F.col("value").cast("binary")) % 2 == 1)
    # A mark that no mention holds separates mentions of several parts.
    written = F.concat(F.when(F.col("part") == 0, "\x00").otherwise(""), "lead", _written(F.col("value"), F.col("surrogate"), F.col("form"), woman))
    by_text = found.join(surrogates, "value").select("digest", "also", "at", "part", written.alias("written")).groupBy(
        "digest", "also").agg(F.array_sort(F.collect_list(F.struct("at", "part", "written"))).alias("found")).select(
        "digest", "also", F.split(F.array_join("found.written", ""), "\x00").alias("found"))

    between = F.split(text, F.concat(F.lit(PATTERN), F.col("also")), -1)
    replaced = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get(F.col("found"), i + 1), F.lit("")))), "")
    changed = holding.join(by_text, "digest").select(F.col("row").withField(f"`{text_column}`", replaced).alias("row"))
    return rows.where(~private).unionByName(changed).select("row.*")
