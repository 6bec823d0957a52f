"""Replace personal data with surrogates of the same type, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import read_table, stage, unstage

#: Titles by the gender that they tell, and the given names that replace one after such a title.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Doctora", "Dra", "Profesora", "Госпожа"),
    "m": ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
    "fm": ("Mx", "Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professeur", "Profesor", "Rev", "Доктор", "Профессор"),
}
#: Words that begin a sentence after "Elm Dr." or "Smith Sr.", and are no names.
NOT_NAMES = ("The", "This", "That", "He", "She", "It", "We", "You", "They", "In", "On", "At", "And", "But", "For", "If", "When", "After", "Then", "There",
             "Der", "Die", "Das", "Er", "Sie", "Es", "Wir", "Le", "La", "Les", "Il", "Elle", "El", "Los", "Las", "Él", "Ella", "Он", "Она", "Они", "Это")
GIVEN_NAMES = {
    "f": ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Lena", "Maria", "Nora", "Olivia", "Paula", "Sara"),
    "m": ("Adam", "Daniel", "David", "Felix", "Jonas", "Leon", "Lucas", "Martin", "Oscar", "Paul", "Simon", "Victor"),
}
GIVEN_NAMES_CYRILLIC = {"f": ("Анна", "Вера", "Елена", "Мария", "Нина", "Ольга"), "m": ("Антон", "Борис", "Иван", "Максим", "Олег", "Павел")}
#: Characters are replaced by others of the same line: the same script, case and sound.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLE = rf"(?:(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\.? )++"
_NAME = rf"(?:(?:\p{{Lu}}\.)+ )*(?!(?:{'|'.join(NOT_NAMES)})(?!\p{{L}}))(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}+(?:-\p{{Lu}}\p{{L}}+)*"
_PERSON = rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME}){{0,2}}"
_SECRET = r"(?i:password|passwd|token|secret|api_?key)\s{0,2}[=:]\s{0,2}[\"']?"
#: What counts as personal data, by type.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)+",
    "secret": rf"{_SECRET}[^\s\"']{{6,}}|(?<![A-Z\d])AKIA[A-Z\d]{{16}}",
    "person": _PERSON,
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "number": r"(?<!\d)(?:\d(?:[ -]?\d){12,18}|\d{3}-\d{2}-\d{4})(?!\d)",
}
ANY = "|".join(PATTERNS.values())


def _drawn(seed: Column, i: Column | int, among: int | Column) -> Column:
    """A number below ``among``, fixed by the seed and i."""
    return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(among) if isinstance(among, int) else among).cast("int")


def _same_shape(value: Column, seed: Column) -> Column:
    """Every letter and digit replaced by one of its alphabet; all else stays."""

    def other(char: Column, i: Column) -> Column:
        found = char
        for alphabet in ALPHABETS:
            found = F.when(F.instr(F.lit(alphabet), char) > 0, F.lit(alphabet).substr(_drawn(seed, i, len(alphabet)) + 1, F.lit(1))).otherwise(found)
        return found

    return F.array_join(F.transform(F.split(value, ""), other), "")


def name_surrogate(name: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement for one part of a person's name: a given name (kind f, m or fm, by gender) or a family name.

    Each attempt makes it a syllable longer, so there are always names left.
    """
    seed = F.sha2(F.concat_ws("\n", F.lit(key), name, attempt.cast("string")), 256)
    pick = lambda choices: F.element_at(F.array(*map(F.lit, choices)), _drawn(seed, -1, len(choices)) + 1)

    def of_script(given: dict[str, tuple[str, ...]], family: str, syllable: str) -> Column:
        start = (F.when(kind == "f", pick(given["f"])).when(kind == "m", pick(given["m"])).when(kind == "fm", pick(given["f"] + given["m"]))
                 .otherwise(_same_shape(F.lit(family), seed)))
        return F.concat(start, F.when(attempt > 0, _same_shape(F.repeat(F.lit(syllable), attempt), F.concat(seed, F.lit("+")))).otherwise(""))

    return F.when(name.rlike(r"^\p{IsCyrillic}"), of_script(GIVEN_NAMES_CYRILLIC, "Нанана", "на")).otherwise(of_script(GIVEN_NAMES, "Nanana", "na"))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement for one match of ``ANY`` but persons: the same for the same value, key and attempt.

    The names of secrets, country codes and the form of a mail address stay.
    A card number that passes the Luhn check gets one that does.  From the
    third attempt on, each adds a digit, so there are always values left, even
    if a text holds all those of one form.
    """
    seeded = lambda part: F.sha2(F.concat_ws("\n", F.lit(key), part, attempt.cast("string")), 256)
    seed = seeded(value)
    kept = lambda pattern: F.regexp_extract(value, pattern, 0)
    rest = lambda pattern: F.regexp_replace(value, pattern, "")

    longer = F.when(attempt > 1, _same_shape(F.repeat(F.lit("0"), attempt - 1), F.sha2(F.concat(seed, F.lit("+")), 256))).otherwise("")
    address = F.concat(_same_shape(F.substring_index(value, "@", 1), seed), longer, F.lit("@"), F.lit("mail"), _drawn(seeded(F.substring_index(value, "@", -1)), 0, 1000000).cast("string"), F.lit(".example.com"))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (_drawn(seed, i, 254) + 1).cast("string")), ".")
    digits = _same_shape(value, seed)
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                       lambda x: F.call_function("luhn_check", F.regexp_replace(x, "[ -]", "")))[0]
    return (F.when(value.contains("@") & value.rlike(f"^(?:{PATTERNS['email']})$"), address)
            .when(value.rlike("^" + _SECRET), F.concat(kept("^" + _SECRET), _same_shape(rest("^" + _SECRET), seed), longer))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _same_shape(value.substr(5, 100), seed)))
            .when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), octets)
            .when(value.startswith("+"), F.concat(kept(r"^\+\d{1,3}"), _same_shape(rest(r"^\+\d{1,3}"), seed), longer))
            .when(value.rlike(r"^\d[\d -]{12,}$") & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), checked)
            .otherwise(F.concat(digits, longer)))


def _all_different(spark: SparkSession, values: DataFrame, draw: Column) -> DataFrame:
    """Distinct values with the attempt at which all their surrogates, given by ``draw``, differ.

    A surrogate is taken if a smaller value has the same one, or if it occurs
    as a real value.  Such values draw again until all surrogates differ.
    """
    values = stage(spark, values.withColumn("attempt", F.lit(0)), "values")
    while True:
        named = values.withColumn("surrogate", draw)
        first = named.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n")).where("n > 1")
        real = named.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")
        taken = stage(spark, named.join(first, "surrogate").where("value <> first").select("value").union(real).distinct(), "taken")
        if taken.isEmpty():
            unstage(spark, taken)
            return values
        again = stage(spark, values.join(taken.withColumn("again", F.lit(1)), "value", "left")
                      .withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again"), "values")
        unstage(spark, values)
        unstage(spark, taken)
        values = again


def redrawn(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """(value, attempt) of all values but persons whose first surrogate was taken."""
    values = docs.select(F.explode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("value")).where(~F.col("value").rlike("^" + _TITLE)).distinct()
    return _all_different(spark, values, surrogate(F.col("value"), key, F.col("attempt"))).where("attempt > 0")


def names_by_document(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """(names_of, surrogates_of_names): for each doc_id with persons, the surrogate of every part of their names.

    Parts are replaced one by one and whatever the title, so a family name
    alone gets the same surrogate as after a given name.
    """
    persons = (docs.where(F.col("text").rlike(_PERSON)).select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("person"))
               .where(F.col("person").rlike("^" + _TITLE)))
    titled = lambda gender: F.col("person").rlike(f"^(?:{'|'.join(TITLES[gender])})\\.? ")
    parts = persons.withColumn("parts", F.split(F.regexp_replace("person", "^" + _TITLE, ""), " ")).select(
        "doc_id", F.size("parts").alias("n"), titled("f").alias("f"), titled("m").alias("m"), F.posexplode("parts").alias("i", "value"))
    parts = stage(spark, parts.select("doc_id", "value", *[(F.col(g) & (F.col("i") < F.col("n") - 1)).alias(g) for g in "fm"], (F.col("i") < F.col("n") - 1).alias("given"))
                  .where("value not like '%.'"), "names")
    kinds = parts.groupBy("value").agg(*[F.max(c).alias(c) for c in ("f", "m", "given")]).select(
        "value", F.when(F.col("f") & ~F.col("m"), "f").when(F.col("m") & ~F.col("f"), "m").when(F.col("given"), "fm").otherwise("family").alias("kind"))
    draw = name_surrogate(F.col("value"), F.col("kind"), key, F.col("attempt"))
    drawn = _all_different(spark, kinds, draw).select("value", draw.alias("surrogate"))
    return parts.select("doc_id", "value").distinct().join(drawn, "value").groupBy(F.col("doc_id").alias("names_of")).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates_of_names"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns, with surrogates for personal data in the column text.

    Who doesn't know the key can't tell which value a surrogate stands for.
    Equal values get equal surrogates in all texts, different values
    different ones; of persons, this holds for each part of the name but
    initials.  A person is known by a title; the parts of the name are then
    replaced wherever the same document has them, with or without a title.
    doc_id should be distinct.  Null and empty texts stay.
    """
    again, names = redrawn(spark, docs, key), names_by_document(spark, docs, key)
    matches = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    if again.isEmpty():
        attempt = lambda value: F.lit(0)
        rows = docs
    else:
        attempts = (docs.select("doc_id", F.explode(F.array_distinct(matches)).alias("value")).join(again, "value")
                    .groupBy(F.col("doc_id").alias("attempts_of")).agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("attempts_by_value")))
        attempt = lambda value: F.coalesce(F.col("attempts_by_value")[value], F.lit(0))
        rows = docs.join(attempts, docs["doc_id"].eqNullSafe(F.col("attempts_of")), "left")
    found, pattern = F.col("surrogates_of_names"), F.lit(ANY)
    if names.isEmpty():
        rows = rows.withColumn("surrogates_of_names", F.lit(None).cast("map<string, string>"))
    else:
        rows = rows.join(names, docs["doc_id"].eqNullSafe(F.col("names_of")), "left")
        longest_first = F.array_join(F.reverse(F.array_sort(F.map_keys(found))), "|")
        pattern = F.when(found.isNull(), pattern).otherwise(F.concat(pattern, F.lit(r"|(?<!\p{L})(?:"), longest_first, F.lit(r")(?!\p{L})")))
    initials = lambda part: _same_shape(part, F.sha2(F.concat_ws("\n", F.lit(key), part), 256))
    person = lambda value: F.concat(F.regexp_extract(value, "^" + _TITLE, 0), F.array_join(
        F.transform(F.split(F.regexp_replace(value, "^" + _TITLE, ""), " "), lambda part: F.when(part.endswith("."), initials(part)).otherwise(found[part])), " "))
    replacement = lambda value: F.when(value.rlike("^" + _TITLE), person(value)).when(found[value].isNotNull(), found[value]).otherwise(surrogate(value, key, attempt(value)))
    between, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    joined = F.array_join(F.zip_with(between, matches, lambda before, value: F.concat(before, F.when(value.isNull(), "").otherwise(replacement(value)))), "")
    return rows.select(*[F.when(F.col("text").rlike(ANY), joined).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns])


def documents_with_surrogates(spark: SparkSession, base_dir: str, key: str = "change this key") -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(spark, read_table(spark, base_dir, "documents").select("doc_id", "text"), key)
