"""Personal data: replace what identifies a person by keyed surrogates of the same kind and format.

The same entity gets the same surrogate in every document, and different ones
get different surrogates, which are also checked against all real entities.
Names keep their title, so that gender stays, and their script. Everything is
written as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Señora", "Г-жа")
#: Country codes by how many digits follow them, where that number is fixed, and all codes of one or two digits.
FIXED_LENGTHS = {8: "45|47|65|852", 9: "27|31|33|34|40|41|48|61|351|380|420|421|966", 10: "1|7|30|44|52|57|63|90|91|92", 11: "86"}
SHORT_CODES = "1|7|2[07]|3[0-469]|4[0134-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
#: What may stand between two digits of a number with a country code, and a trunk zero that is dialled only without the code.
GAP, TRUNK = r"[ \u00a0./()-]{0,3}", r"(?:[ \u00a0]?\(0\))?+"
INTERNATIONAL = (r"(?<![0-9+])(?:\+|00(?![0-9]{2}[ -][0-9]{4}[ -][0-9]{4}))(?:" + "|".join(
    rf"(?:{codes}){TRUNK}(?:{GAP}[0-9]){{{n}}}(?![0-9])" for n, codes in FIXED_LENGTHS.items()) + rf"|[1-9][0-9]{TRUNK}(?:{GAP}[0-9]){{5,12}}[0-9])")
NORTH_AMERICAN = r"(?:1[ .-]?)?(?:\([2-9][0-9]{2}\)[ .-]{0,3}|[2-9][0-9]{2}[ ./-])[0-9]{3}[ .-]?[0-9]{4}"
BRACKETED = r"\([0-9]{2,5}\)[ ./-]{0,3}(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2,3}(?:[ .-][0-9]{2}){2,3})"
#: Numbers with a trunk zero, which must not be dates, and further groupings that amounts don't have.
GROUPED = (r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})"
           r"|(?![0-9]{2}[./-][0-9]{2}[./-](?:[0-9]{4}|[0-9]{2})(?![0-9]))(?=[0-9]{2,5}[ ./-])0[1-9](?:[ ./-]?[0-9]){5,7}[ ./-]?[0-9]{2}"
           r"|[1-9][0-9]{2}-[0-9]{3}-[0-9]{3}|1[3-9][0-9][ -][0-9]{4}[ -][0-9]{4}|[6-9][0-9]{4}[ -][0-9]{5}")
#: Kinds by what is tried first where several could begin.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "phone": rf"(?=[+(0-9])(?:{INTERNATIONAL}|{BRACKETED}|(?<![0-9+]|[0-9][.-])(?:{NORTH_AMERICAN}|{GROUPED}))(?![0-9])",
    "account": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "secret": r"(?<=[=:] ?[\"'])[0-9A-Fa-f]{32,64}(?![0-9A-Fa-f])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? \p{{Lu}}\p{{Ll}}{{1,30}}+(?: \p{{Lu}}\p{{Ll}}{{1,30}}+)?",
}
ANY = "|".join(PATTERNS.values())
#: First names by script and gender, and syllables for last names by script.
FIRST_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Samuel", "Victor"),
    ("latin", "female"): ("Anna", "Clara", "Diana", "Emma", "Eva", "Julia", "Laura", "Maria", "Nina", "Olivia", "Sara", "Sofia"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Егор", "Иван", "Максим", "Олег", "Павел"),
    ("cyrillic", "female"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
}
SYLLABLES = {"latin": ("ba", "den", "fo", "gar", "hel", "ka", "lin", "mar", "no", "per", "ras", "sol", "ta", "ver", "wi", "zan"),
             "cyrillic": ("ба", "вер", "го", "дан", "зо", "ка", "лин", "мар", "но", "пе", "рас", "сол", "та", "фе", "хо", "шин")}


def entity_kind(entity: Column) -> Column:
    digits = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    return (F.when(F.contains(entity, F.lit("@")), "email").when(entity.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
            .when(entity.rlike(r"^\p{L}+(-\p{L}+)?\.? \p{Lu}"), "name").when(entity.rlike("^[0-9A-Fa-f]{32,64}$"), "secret")
            .when(entity.rlike("^([+(]|00[1-9])") | (digits < 13), "phone").otherwise("account"))


def untitled(name: Column) -> Column:
    return F.substr(name, F.instr(name, " ") + 1)


def with_known_names(names: Column) -> Column:
    """The pattern for a text with these titled names, which also finds them and their parts without a title."""
    plain = F.transform(names, untitled)
    either = F.array_join(F.array_distinct(F.concat(F.filter(plain, lambda n: F.contains(n, F.lit(" "))), F.split(F.array_join(plain, " "), " "))), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ANY)


def named_in_full(entity: Column, names: Column) -> Column:
    """The first of the titled names that an untitled mention is part of; other entities as they are."""
    part_of = F.filter(names, lambda n: F.contains(F.concat(untitled(n), F.lit(" ")), F.concat(entity, F.lit(" "))))
    return F.when(entity.rlike(r"^\p{Lu}\p{Ll}+( \p{Lu}\p{Ll}+)?$") & ~entity.rlike(f"^{PATTERNS['name']}$"), F.get(part_of, F.lit(0))).otherwise(entity)


def without_trunk_zero(entity: Column, instead: str = "") -> Column:
    return F.regexp_replace(entity, r"^((?:\+|00)[0-9]{1,3}[ \u00a0]?)\(0\)", f"$1{instead}")


def same_entity(entity: Column) -> Column:
    """What two mentions of one entity have in common: letters in lower case, numbers without their separators.

    Phone numbers with a country code begin with a plus, also where the
    grouping tells the code.
    """
    kind = entity_kind(entity)
    digits = F.regexp_replace(without_trunk_zero(entity), "[^0-9]", "")
    phone = (F.when(entity.startswith("+"), F.concat(F.lit("+"), digits)).when(entity.startswith("00"), F.concat(F.lit("+"), F.substr(digits, F.lit(3))))
             .when(entity.rlike(f"^{NORTH_AMERICAN}$"), F.concat(F.lit("+1"), F.right(digits, F.lit(10)))).otherwise(digits))
    return F.concat(kind, F.lit(":"), F.when(kind == "phone", phone).when(kind == "account", digits).otherwise(F.lower(entity)))


def _picked(values: tuple[str, ...], seed: Column, at: int | Column) -> Column:
    """One of the values, by two hexadecimal digits of the seed."""
    number = F.conv(F.substring(seed, F.lit(at) if isinstance(at, int) else at, F.lit(2)), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, values)), F.pmod(number, F.lit(len(values))) + 1)


def surrogate_core(identity: Column, attempt: Column, key: str) -> Column:
    """A replacement in the plain form of same_entity, without the kind; another for each attempt."""
    kind, plain = F.substring_index(identity, ":", 1), F.substr(identity, F.instr(identity, ":") + 1)
    seed = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), identity), 256)
    digits = F.translate(seed, "abcdef", "035792")
    octets = [F.conv(F.substring(seed, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1 for i in range(4)]
    # as many digits as before; country codes, trunk zeros and the first digit of accounts stay
    kept = F.when(kind == "phone", F.length(F.regexp_extract(plain, rf"^(?:\+(?:{SHORT_CODES}|[0-9]{{3}})|0?)", 0))).otherwise(1)
    number = F.concat(F.substr(plain, F.lit(1), kept), F.substr(digits, F.lit(1), F.length(plain) - kept))
    script = lambda table: F.when(plain.rlike(r"\p{IsCyrillic}"), table("cyrillic")).otherwise(table("latin"))
    title = F.substring_index(plain, " ", 1)
    female = F.rtrim(title, F.lit(".")).isin([t.lower() for t in FEMALE_TITLES])
    first = script(lambda s: F.when(female, _picked(FIRST_NAMES[s, "female"], seed, 1)).otherwise(_picked(FIRST_NAMES[s, "male"], seed, 1)))
    last = script(lambda s: F.array_join(F.transform(F.sequence(F.lit(1), F.least(attempt + 4, F.lit(20))), lambda i: _picked(SYLLABLES[s], seed, i * 2 + 1)), ""))
    two = F.size(F.split(plain, " ")) > 2
    return (F.when(kind == "email", F.concat(F.substr(seed, F.lit(1), F.lit(16)), F.lit("@"), F.substring(seed, 20, 6), F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", *octets)).when(kind == "secret", F.substr(seed, F.lit(1), F.length(plain)))
            .when(kind == "name", F.concat_ws(" ", title, F.when(two, F.lower(first)), last)).otherwise(number))


def in_format_of(entity: Column, core: Column) -> Column:
    """The replacement written like the entity: separators of numbers, upper case of secrets, and capitals of names."""
    kind = entity_kind(entity)
    # digits are counted from the end, as a mention can lack the country code or have zeros before it
    number, digits = without_trunk_zero(entity, "(o)"), F.regexp_replace(core, "[^0-9]", "")
    place = lambda i: F.length(digits) - F.length(F.regexp_replace(F.substr(number, i + 2), "[^0-9]", ""))
    spaced = F.replace(F.array_join(F.transform(F.split(number, ""), lambda c, i: F.when(
        c.rlike("[0-9]") & (place(i) > 0), F.substr(digits, place(i), F.lit(1))).otherwise(c)), ""), F.lit("(o)"), F.lit("(0)"))
    return (F.when(kind.isin("phone", "account"), spaced).when(kind == "name", F.concat(F.substring_index(entity, " ", 1), F.lit(" "), F.initcap(
        F.substr(core, F.instr(core, " ") + 1)))).when((kind == "secret") & (entity == F.upper(entity)), F.upper(core)).otherwise(core))


def same_part(entity: Column, whole: Column, new: Column) -> Column:
    """Of the new text for the whole entity, what stands for this mention: of untitled names the same part."""
    return (F.when(entity == whole, new).when(entity == untitled(whole), untitled(new))
            .when(entity == F.substring_index(whole, " ", -1), F.substring_index(new, " ", -1)).otherwise(F.substring_index(untitled(new), " ", 1)))


def choose_surrogates(entities: DataFrame, key: str, most_rounds: int = 50) -> DataFrame:
    """A surrogate for every identity of the one-column table, all different and none equal to a real identity.

    Where several get the same, the first in order keeps it and the others try
    again. It is an error if some are left after so many rounds: then a format
    has fewer values than the data has entities.
    """
    spark, path = entities.sparkSession, shared_path(entities.sparkSession, "surrogates")
    entities.write.parquet(f"{path}/entities")
    real = spark.read.parquet(f"{path}/entities")
    open_ones, given = real, None
    for attempt in range(most_rounds):
        tried = open_ones.withColumn("core", surrogate_core(F.col("identity"), F.lit(attempt), key))
        tried = tried.withColumn("as_identity", F.concat(F.substring_index("identity", ":", 1), F.lit(":"), F.lower("core")))
        taken = real.select(F.col("identity").alias("as_identity"))
        taken = taken if given is None else taken.unionByName(given.select("as_identity"))
        first = tried.groupBy("as_identity").agg(F.min("identity").alias("first")).join(taken, "as_identity", "left_anti")
        tried.join(first, "as_identity", "left").withColumn("mine", F.coalesce(F.col("first") == F.col("identity"), F.lit(False))).write.parquet(f"{path}/{attempt}")
        tried = spark.read.parquet(f"{path}/{attempt}")
        new = tried.where("mine").select("identity", "core", "as_identity")
        given = new if given is None else given.unionByName(new)
        open_ones = tried.where("not mine").select("identity")
        if open_ones.isEmpty():
            return given.select("identity", "core")
    raise ValueError("too few values of some format to replace every entity by another one")


def replace_personal_data(docs: DataFrame, text_col: str = "text", key: str = "surrogates") -> DataFrame:
    """The documents with personal data replaced in the text, and n_replaced, the number of mentions.

    Other columns and rows stay as they are, in any number of copies; a column
    that is called n_replaced already is replaced. Null and empty texts stay.
    Names are known by a title; where a text has one, its mentions without the
    title go too. The key decides which surrogates come out.
    """
    spark, path = docs.sparkSession, shared_path(docs.sparkSession, "personal")
    text, none = F.col(f"row.`{text_col}`"), F.array().cast("array<string>")
    found = F.coalesce(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), none)
    names = F.array_distinct(F.filter("found", lambda e: e.rlike(f"^{PATTERNS['name']}$")))
    again = F.when(F.size("names") > 0, F.regexp_extract_all(text, with_known_names(F.col("names")), F.lit(0))).otherwise(F.col("found"))
    (docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")).withColumn("found", found)
     .withColumn("names", names).withColumn("found", again).withColumn("holds", F.size("found") > 0).write.partitionBy("holds").parquet(path))
    kind = f"row {docs.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, row_id long, found array<string>, names array<string>, holds boolean"
    rows = spark.read.schema(kind).parquet(path)
    mentions = (rows.where("holds").select("row_id", "names", F.posexplode("found").alias("place", "entity"))
                .select("row_id", "place", "entity", named_in_full(F.col("entity"), F.col("names")).alias("whole")).withColumn("identity", same_entity(F.col("whole"))))
    surrogates = choose_surrogates(mentions.select("identity").distinct(), key)
    new = (mentions.join(surrogates, "identity").withColumn("new", in_format_of(F.col("whole"), F.col("core"))).groupBy("row_id")
           .agg(F.sort_array(F.collect_list(F.struct("place", same_part(F.col("entity"), F.col("whole"), F.col("new")).alias("text")))).alias("new")))
    between = F.split(text, with_known_names(F.col("names")), -1)
    replaced = F.array_join(F.zip_with(between, F.col("new.text"), lambda part, entity: F.concat(part, F.coalesce(entity, F.lit("")))), "")
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in (text_col, "n_replaced")]
    changed = rows.where("holds").join(new, "row_id").select(*others, replaced.alias(text_col), F.size("found").alias("n_replaced"))
    return rows.where("not holds").select(*others, text.alias(text_col), F.lit(0).alias("n_replaced")).unionByName(changed)


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document under root: doc_id, text with surrogates, and n_replaced."""
    return replace_personal_data(read_columns(read_table(spark, root, "documents"), doc_id="doc_id", text="text"))
