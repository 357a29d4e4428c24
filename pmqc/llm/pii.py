"""Replace personal data by surrogates of the same kind.

Mail addresses, phone, card and IP numbers, access keys and names after a title
are detected by pattern; a name found so is also replaced where the same text
repeats it without a title. Every distinct entity gets one surrogate, drawn from a
keyed hash, and all its mentions get that one, so who is who stays clear
without telling who it was.

A surrogate keeps the entity's type and format: digits stay digits in the same
grouping, card numbers keep their check sum's validity, IP octets stay in range,
capitals stay capitals. A given name keeps its gender, told by the title, and
any name keeps its script.

How it scales
  * Everything is made of built-in column functions. Mentions are counted out
    as distinct entities before any is drawn; texts move once.
  * Capitalised words are looked up only in texts that name somebody, by a join.
  * Surrogates are compared with each other and with all real entities by
    aggregation. Only those that clash are drawn again.

Defined cases
  * Null texts stay null; texts without an entity stay as they are.
  * Phone and card numbers are the same entity in any grouping, mail addresses
    and names in any case. A family name is one entity for all its bearers.
  * A capitalised word that equals a name of the same text counts as that name, even
    where it means something else. If it is both a given and a family name, it
    counts as the family name.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table, saved, text_key

MAIL = "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]++@(?:[A-Za-z0-9-]+\\.)+[A-Za-z]{2,}"
IP = "(?<![\\d.])(?:(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)\\.){3}(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)(?![\\d]|\\.\\d)"
CARD = "(?<![\\p{L}\\d])(?:\\d{13,19}|\\d{4}(?:[ -]\\d{4}){3})(?![\\p{L}\\d])"
PHONE = "(?<![\\p{L}\\d+])(?:\\+\\d{1,3}[ .-]?(?:\\(\\d{2,4}\\)|\\d{2,4})|\\(\\d{3}\\)|\\d{3}(?=-\\d{3}-))[ .-]?\\d{3,4}[ .-]?\\d{3,4}(?!\\d)"
KEY = "(?<![\\p{L}\\d])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|AKIA[0-9A-Z]{16})(?![\\p{L}\\d])"
TITLES = {"m": "Mr|Herr|Señor|Monsieur|г-н", "f": "Mrs|Ms|Miss|Frau|Señora|Madame|г-жа"}
NAME = f"(?<!\\p{{L}})(?:{TITLES['m']}|{TITLES['f']})\\.? \\p{{Lu}}\\p{{Ll}}+(?: \\p{{Lu}}\\p{{Ll}}+)?"
ENTITY = "|".join([MAIL, KEY, IP, CARD, PHONE, NAME])
CAPITALISED = "(?<!\\p{L})\\p{Lu}\\p{L}+"
NAME_KINDS = ("name_m", "name_f", "family")
SECRET_SETTING = "spark.pmqc.pseudonymSecret"

# Syllables that surrogate names are made of, and how a given name ends.
SYLLABLES = {
    "latin": "ba be da do fa fe ga go ka ke la le ma me na no pa pe ra re sa se ta to va ve za ze".split(),
    "cyrillic": "ба бе да до фа фе га го ка ке ла ле ма ме на но па пе ра ре са се та то ва ве за зе".split(),
}
ENDINGS = {"latin": {"name_m": "rik", "name_f": "lina", "family": "sen"}, "cyrillic": {"name_m": "слав", "name_f": "лина", "family": "енко"}}
MAX_DRAWS = 40


def _parts(mention: Column) -> Column:
    """A mention as pieces (lead, kind, value): what stays before it, and what is replaced."""
    piece = lambda lead, kind, value: F.struct(lead.alias("lead"), kind.alias("kind"), value.alias("value"))
    whole = lambda kind: F.array(piece(F.lit(""), F.lit(kind), mention))
    title = F.regexp_extract(mention, "^\\S+ ", 0)
    first = F.regexp_extract(mention, "^\\S+ (\\S+)", 1)
    second = F.regexp_extract(mention, "^\\S+ \\S+ (\\S+)$", 1)
    given = F.when(mention.rlike(f"^(?:{TITLES['f']})\\.? "), "name_f").otherwise("name_m")
    country = F.regexp_extract(mention, "^\\+\\d{1,3}(?=[ .(-])", 0)
    digits = F.length(F.regexp_replace(mention, "\\D", ""))
    return (
        F.when(mention.rlike("^\\p{Lu}\\p{L}+$") & ~mention.rlike(f"^(?:{KEY})$"), whole("word"))
        .when(F.contains(mention, F.lit("@")), whole("mail"))
        .when(mention.rlike(f"^(?:{NAME})$"), F.when(second == "", F.array(piece(title, F.lit("family"), first))).otherwise(F.array(piece(title, given, first), piece(F.lit(" "), F.lit("family"), second))))
        .when(mention.rlike(f"^(?:{IP})$"), whole("ip"))
        .when(mention.rlike("^[+(]") | (digits <= 12) & mention.rlike("^[\\d -]+$"), F.array(piece(country, F.lit("phone"), F.substr(mention, F.length(country) + 1))))
        .when(mention.rlike("^[\\d -]+$") & (digits <= 19), whole("card"))
        .otherwise(whole("key"))
    )


def _entity(kind: Column, value: Column) -> Column:
    """What all spellings of one entity have in common."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, "\\D", "")).when(kind == "key", value).otherwise(F.lower(value))


def _luhn(digits: Column) -> Column:
    """Check sum of a card number, modulo 10: 0 if it is valid."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10


def _draw(secret: str, attempt: int) -> Column:
    """A surrogate for (kind, entity), in the entity's common form."""
    kind, entity = F.col("kind"), F.col("entity")
    noise = F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(secret), F.lit(str(attempt)), F.lit(str(k)), kind, entity).cast("binary"), 512) for k in range(2)])
    at = lambda i: F.conv(F.substr(noise, (i * 2) % 254 + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, i: F.substr(F.lit(letters), at(i) % len(letters) + 1, F.lit(1))
    each = lambda text, change: F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), change), "")
    as_is = lambda c, i: (
        F.when(c.rlike("[0-9]"), pick("0123456789", i))
        .when(c.rlike("\\p{IsCyrillic}"), pick("абвгдежзиклмнопрст", i))
        .when(c.rlike("\\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i))
        .otherwise(c)
    )
    mail = F.concat(each(F.substring_index(entity, "@", 1), as_is), F.lit(f"{attempt}" if attempt > 3 else ""), F.lit("@"), each(F.regexp_extract(entity, "@(.*)\\.", 1), lambda c, i: as_is(c, i + 64)), F.regexp_extract(entity, "\\.[^.]*$", 0))
    hexadecimal = each(entity, lambda c, i: F.when(entity.startswith("AKIA"), F.when(i < 4, c).otherwise(pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", i))).when(entity.rlike("[A-F]"), pick("0123456789ABCDEF", i)).otherwise(pick("0123456789abcdef", i)))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (at(i) % 254 + 1).cast("string")), ".")
    digits = each(entity, as_is)
    # The last digit of a card number puts the check sum where the real one's is.
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    card = F.concat(body, ((10 + _luhn(entity) - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))
    script = lambda s: F.concat(
        *[F.element_at(F.array(*map(F.lit, SYLLABLES[s])), at(F.lit(k)) % len(SYLLABLES[s]) + 1) for k in range(2 + attempt)],
        *[F.when(kind == k, e).otherwise("") for k, e in ENDINGS[s].items()],
    )
    name = F.when(entity.rlike("\\p{IsCyrillic}"), script("cyrillic")).otherwise(script("latin"))
    return F.when(kind == "mail", mail).when(kind == "ip", octets).when(kind == "card", card).when(kind == "phone", digits).when(kind == "key", hexadecimal).otherwise(name)


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct entities; no surrogate is used twice or is a real entity."""
    left, done = entities, []
    for attempt in range(MAX_DRAWS):
        drawn = left.withColumn("surrogate", _draw(secret, attempt))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        taken = entities.select("kind", F.col("entity").alias("surrogate"))
        for d in done:
            taken = taken.unionByName(d.select("kind", "surrogate"))
        done.append(saved(owners.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "entity", "surrogate"), "surrogates"))
        left = saved(left.join(done[-1], ["kind", "entity"], "left_anti"), "clashes")
        if left.isEmpty():
            break
    else:
        raise ValueError(f"some entities have no free surrogate of their format after {MAX_DRAWS} draws")
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def _pour(surrogate: Column, kind: Column, value: Column) -> Column:
    """The surrogate in the format of one mention: its grouping and its capitals."""
    seen = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "\\D", ""))
    grouped = F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(surrogate, seen(i), F.lit(1))).otherwise(c)), "")
    return (
        F.when(kind.isin("phone", "card"), grouped)
        .when((value == F.upper(value)) & (value != F.lower(value)) & (kind != "key"), F.upper(surrogate))
        .when(kind.isin(*NAME_KINDS), F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _by_pattern(apply) -> Column:
    """``apply`` with the pattern of entities; in a text that names somebody also of capitalised words."""
    return F.when(F.col("text").rlike(NAME), apply(f"{ENTITY}|{CAPITALISED}")).otherwise(apply(ENTITY))


def _with_repeated_names(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the kind of a name for each word that is a name elsewhere in the same text."""
    named = pieces.where(F.col("kind").isin(*NAME_KINDS)).groupBy("doc_id", "key", "entity").agg(F.min("kind").alias("_kind"))
    named = named.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("entity").alias("_entity"), "_kind")
    words = pieces.where("kind = 'word'")
    same = words["doc_id"].eqNullSafe(named["_id"]) & (words["key"] == named["_key"]) & (words["entity"] == named["_entity"])
    found = words.join(named, same, "left").withColumn("kind", F.coalesce("_kind", "kind"))
    return pieces.where("kind <> 'word'").unionByName(found.select(*pieces.columns))


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced mentions in ``_n_entities``."""
    found = _by_pattern(lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    pieces = saved(
        docs.select("doc_id", text_key(F.col("text")).alias("key"), F.posexplode(found).alias("at", "mention"))
        .select("doc_id", "key", "at", F.posexplode(_parts(F.col("mention"))).alias("part", "p"))
        .select("doc_id", "key", "at", "part", "p.lead", "p.kind", "p.value", _entity(F.col("p.kind"), F.col("p.value")).alias("entity")),
        "mentions",
    )
    known = surrogates(pieces.where("kind <> 'word'").select("kind", "entity").distinct(), secret)
    new = F.coalesce(_pour(F.col("surrogate"), F.col("kind"), F.col("value")), "value")
    piece = F.struct("at", "part", F.concat("lead", new).alias("new"), F.col("surrogate").isNotNull().alias("changed"))
    changed = (
        _with_repeated_names(pieces).join(known, ["kind", "entity"], "left")
        .groupBy("doc_id", "key")
        .agg(F.collect_set(piece).alias("_new"))
        .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "_new")
    )
    # The text between mentions is what a split at them leaves; mention i follows gap i.
    gaps = F.transform(
        _by_pattern(lambda pattern: F.split("text", pattern)),
        lambda g, i: F.struct(i.alias("at"), F.lit(-1).alias("part"), g.alias("new"), F.lit(False).alias("changed")),
    )
    joined = F.array_join(F.transform(F.array_sort(F.concat(gaps, "_new")), lambda p: p["new"]), "")
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(joined)
    replaced = F.array_distinct(F.transform(F.filter("_new", lambda n: n["changed"]), lambda n: n["at"]))
    return docs.join(changed, docs["doc_id"].eqNullSafe(changed["_id"]) & (text_key(docs["text"]) == changed["_key"]), "left").select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size(replaced), F.lit(0)).alias("_n_entities"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """All of ``documents`` with personal data replaced.

    Whoever holds the secret can repeat the surrogates, and find short numbers by
    trying them all. It comes from the setting ``spark.pmqc.pseudonymSecret``; without
    one, each call draws its own and forgets it.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return pseudonymise(docs, secret).withColumnRenamed("_n_entities", "n_entities")
