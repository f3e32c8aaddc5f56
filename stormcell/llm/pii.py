"""Pseudonymize PII with realistic surrogates derived from a secret key (see ``entities`` for what is detected).

Surrogates preserve the entity's kind, script and format: digits map to digits and vowels to vowels, card and account
numbers have valid check digits, addresses stay well formed, and names keep their gender. All mentions of an entity
get the same surrogate across documents and spellings. A surrogate that collides with another surrogate or with a
real entity in the corpus is regenerated, and is lengthened if its format has too few unused values.
Given names are instead permuted within their script and gender, with no fixed points or collisions.

Edge cases: null texts and texts without mentions are unchanged. Each row is rewritten from its own text, even if
its ``doc_id`` is null or duplicated. Other columns pass through unless an output column overwrites them.
"""

from __future__ import annotations

import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcell.llm.columns import doc_key, let, packed, unpacked
from stormcell.llm.entities import (
    DIGIT_KINDS,
    GIVEN_NAMES,
    parse_mention,
    build_mention_pattern,
    extract_mentions,
    extract_person_names,
)
from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize, materialize_with_metrics

# Classes of interchangeable characters: digits, then vowels and consonants for each script.
LATIN_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
ALPHABETS = (
    "0123456789",
    "aeiou",
    "àáâäèéêëíîïóôöúûü",
    LATIN_CONSONANTS,
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αάεέηήιίϊοόυύϋωώ",
    "βγδζθκλμνξπρσςτφχψ",
)
HEX_ALPHABETS = ("0123456789", "abcdef")
# Family name suffixes that indicate gender in Russian, Greek, Polish and Czech.
GENDERED_SUFFIX_PATTERN = (
    r"(?<=\p{L}{2})(?:[оеё]ва?|[иы]на?|ая|[иыо]й|[οόηήαά]ς|ο[υύ]|sk[ai]|ová)$"
)
# After this many attempts, a surrogate may deviate from its entity's format.
FORMAT_PRESERVING_ATTEMPTS = 6


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, recompute ``n_chars``, and list the replaced ``kinds`` in text order.

    Surrogates are deterministic for a given ``key``. Anyone with the key can test guesses of the original values.
    The key appears in the query plan, so treat plans and event logs as equally sensitive.
    """
    mentions = materialize(_explode_mentions(docs), "mentions")
    surrogates = assign_surrogates(mentions.select("kind", "identity").distinct(), key)
    surrogates = SkewAwareLookup(
        surrogates,
        ["kind", "identity"],
        "surrogates",
        "64 + 2 * octet_length(identity)",
    )
    sorted_edits = F.sort_array(
        F.collect_set(
            F.struct("position", "kind", _format_replacement().alias("replacement"))
        )
    )
    mentions_by_doc = surrogates.join(mentions, ["doc_key"]).groupBy("doc_key")
    edits = mentions_by_doc.agg(
        F.any_value("names", True).alias("names"), sorted_edits.alias("edits")
    )
    edit_bytes = (
        "96 + 96 * size(edits) + octet_length(array_join(edits.replacement, ''))"
    )
    docs_with_edits = SkewAwareLookup(edits, ["doc_key"], "edits", edit_bytes).join(
        packed(docs, doc_key=doc_key()), how="left"
    )
    rewritten = _interleave(
        F.split("row.text", build_mention_pattern(F.col("names"))),
        F.col("edits.replacement"),
    )
    return unpacked(
        docs_with_edits.withColumn(
            "text",
            F.when(F.col("edits").isNull(), F.col("row.text")).otherwise(rewritten),
        ),
        text=F.col("text"),
        n_chars=F.length("text").cast("bigint"),
        kinds=F.coalesce("edits.kind", F.array()),
    )


def _explode_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per parsed mention with its ``position``. Only a text's first mention carries its ``names``."""

    def build_mentions(names: Column) -> Column:
        def build_mention_struct(mention: Column, position: Column) -> Column:
            return F.struct(
                position, F.when(position == 0, names), parse_mention(mention)
            )

        return F.transform(extract_mentions(F.col("text"), names), build_mention_struct)

    exploded = F.inline(let(extract_person_names(F.col("text")), build_mentions)).alias(
        "position", "names", "entity"
    )
    return docs.select(doc_key().alias("doc_key"), exploded).select(
        "doc_key", "position", "names", "entity.*"
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each of the distinct ``entities`` (``kind``, ``identity``) a ``surrogate`` unique within its kind."""
    is_given_name = F.col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[F.col("identity")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = entities.selectExpr("kind", "identity AS surrogate")
    # Reserved values have a null identity, so they sort first. Few entities collide on one value, even on skewed data.
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(key, attempt)
        ).unionByName(reserved, allowMissingColumns=True)
        candidates = candidates.withColumn("is_granted", is_first).filter(
            "identity IS NOT NULL"
        )
        candidates, metrics = materialize_with_metrics(
            candidates, "claims", n_refused="count_if(NOT is_granted)"
        )
        assigned.append(candidates.filter("is_granted").drop("is_granted"))
        if not metrics["n_refused"]:
            return reduce(DataFrame.unionByName, assigned)
        pending = candidates.filter("NOT is_granted").select("kind", "identity")
        reserved = reserved.unionByName(assigned[-1].drop("identity"))


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, in a cyclic order derived from ``key``."""
    successors = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        successors |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return F.str_to_map(
        F.lit(",".join(f"{name}:{successor}" for name, successor in successors.items()))
    )


def _generate_surrogate(key: str, attempt: int) -> Column:
    """Generate an entity's candidate surrogate for the given ``attempt``."""
    kind = F.col("kind")
    identity = F.col("identity")
    n_extra = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)

    def hash_with_key(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(key), *parts), 256)

    def pad(value: Column) -> Column:
        return F.concat(value, F.repeat(F.right(value, F.lit(1)), n_extra))

    def generate_for_kind(seed: Column) -> Column:
        user = F.substring_index(identity, "@", 1)
        domain = F.substring_index(identity, "@", -1)
        suffix = F.regexp_extract(identity, GENDERED_SUFFIX_PATTERN, 0)
        stem = F.left(identity, F.length(identity) - F.length(suffix))
        email = F.concat(
            _scramble_characters(F.concat(user, F.lit("0" * n_extra)), seed),
            F.lit("@"),
            _scramble_characters(
                F.regexp_replace(domain, r"[^.]+$", ""), hash_with_key(domain)
            ),
            F.substring_index(domain, ".", -1),
        )
        return (
            F.when(kind == "email", email)
            .when(
                kind == "family_name",
                F.concat(_scramble_characters(pad(stem), seed), suffix),
            )
            .when(kind == "ip", _generate_ip_address(identity, seed, attempt))
            .when(kind == "card", _generate_card_number(pad(identity), seed))
            .when(kind == "iban", _generate_iban(pad(identity), seed))
            .when(
                identity.rlike("^[0-9a-fA-F]+$"),
                _scramble_characters(pad(identity), seed, HEX_ALPHABETS),
            )
            .otherwise(
                _scramble_characters(F.concat(identity, F.lit("0" * n_extra)), seed)
            )
        )

    return let(hash_with_key(kind, F.lit(str(attempt)), identity), generate_for_kind)


def _scramble_characters(
    value: Column, seed: Column, alphabets: tuple[str, ...] = ALPHABETS
) -> Column:
    """Replace each letter and digit in ``value`` with a pseudorandom one of the same alphabet and case."""

    def sample_character(alphabet: Column, position: Column) -> Column:
        return F.substr(
            alphabet,
            F.pmod(F.xxhash64(seed, position), F.length(alphabet)) + 1,
            F.lit(1),
        )

    def replace_character(character: Column, position: Column) -> Column:
        matching_alphabet = F.get(
            F.filter(
                F.lit(list(alphabets)),
                lambda alphabet: alphabet.contains(F.lower(character)),
            ),
            0,
        )
        alphabet = F.coalesce(
            matching_alphabet,
            F.when(character.rlike(r"[\p{L}\p{N}]"), LATIN_CONSONANTS),
            character,
        )
        replacement = let(alphabet, lambda chars: sample_character(chars, position))
        return F.when(character == F.lower(character), replacement).otherwise(
            F.upper(replacement)
        )

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _generate_ip_address(identity: Column, seed: Column, attempt: int) -> Column:
    """Generate an IPv4 address with the same digit count per octet. Later attempts fall back to any IPv4, then IPv6."""

    def generate_octet(original: Column, position: Column) -> Column:
        n_digits = (
            F.length(original) if attempt < FORMAT_PRESERVING_ATTEMPTS else F.lit(0)
        )
        min_value = F.lit([0, 0, 10, 100])[n_digits]
        n_values = F.lit([256, 10, 90, 156])[n_digits]
        return (min_value + F.pmod(F.xxhash64(seed, position), n_values)).cast("string")

    if attempt >= 3 * FORMAT_PRESERVING_ATTEMPTS:
        return F.concat_ws(
            ":", F.lit("2001:db8"), *(F.substring(seed, 1 + 4 * n, 4) for n in range(6))
        )
    return F.array_join(F.transform(F.split(identity, r"\."), generate_octet), ".")


def _generate_card_number(digits: Column, seed: Column) -> Column:
    """Generate a card number that keeps the first digit (the card network) and ends in a valid Luhn check digit."""

    def apply_luhn_weight(digit: Column, index_from_end: Column) -> Column:
        product = digit.cast("int") * (2 - index_from_end % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def with_check_digit(payload: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(payload), ""), apply_luhn_weight),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    middle = F.substr(digits, F.lit(2), F.length(digits) - 2)
    return let(
        F.concat(F.left(digits, F.lit(1)), _scramble_characters(middle, seed)),
        with_check_digit,
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits (ISO 13616)."""
    country = F.left(iban, F.lit(2))

    def with_check_digits(account: Column) -> Column:
        numbers = F.transform(
            F.split(F.concat(account, country, F.lit("00")), ""),
            lambda c: F.conv(c, 36, 10),
        )
        digits = F.split(F.array_join(numbers, ""), "")
        remainder = F.aggregate(
            digits, F.lit(0), lambda acc, digit: (acc * 10 + digit.cast("int")) % 97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    return let(_scramble_characters(F.substr(iban, F.lit(5)), seed), with_check_digits)


def _format_replacement() -> Column:
    """Format the surrogate to match the original mention and prepend the mention's ``lead`` prefix."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")
    digits = F.regexp_replace(value, "[^0-9]", "")
    new_digits = F.concat(
        F.left(digits, F.length(digits) - F.length("identity")), surrogate
    )
    formatted = (
        F.when(
            kind.isin(*DIGIT_KINDS),
            _interleave(F.split(value, "[0-9]"), F.split(new_digits, "")),
        )
        .when(
            kind == "iban", _interleave(F.split(value, "[^ ]"), F.split(surrogate, ""))
        )
        .when((kind == "email") & (value == F.upper(value)), F.upper(surrogate))
        .otherwise(surrogate)
    )
    return F.concat("lead", formatted)


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
