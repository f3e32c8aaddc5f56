"""Detect PII and secrets in text using regular expressions and a small list of given names.

A *mention* is one matched string. It has a ``kind``; a prefix (``lead``) that is preserved, such as a country code
or ``password=``; a ``value``; and an ``identity``, the normalized value shared by all spellings of one entity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormcell.llm.columns import let

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer Julia Katharina"
        " Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Sabine Sarah Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph Juan"
        " Jürgen Klaus Louis Manuel Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αγγελική Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD_PATTERN = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_GIVEN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_TITLE = f"(?:{'|'.join(TITLES)})"
PERSON_PATTERN = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})"
    rf"{WORD_START}(?:{_TITLE}\.? |(?={_GIVEN} ))"
    rf"((?:{_GIVEN} ){{0,3}}(?!{_TITLE}\b){NAME_WORD_PATTERN}){WORD_END}"
)

OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
COUNTRY_CODE_PATTERN = r"\+\d{1,3}[ .-]"
SECRET_PREFIX_PATTERN = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["']|: ?(?=[^\s\d]*+\d))"""
# Entity kind -> (full mention pattern, prefix pattern), in order of precedence.
PATTERNS = {
    "email": (
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
        "",
    ),
    "secret": (
        SECRET_PREFIX_PATTERN + r"""[^\s"',;]{5,}[^\s"',;.]""",
        SECRET_PREFIX_PATTERN,
    ),
    "access_key": (r"(?:AKIA|ASIA)[0-9A-Z]{16}", "A[KS]IA"),
    "iban": (r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?", ""),
    "card": (r"[2-6]\d{3}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})", ""),
    "national_id": (r"\d{3}-\d{2}-\d{4}", ""),
    "ip": (rf"(?<!\d\.){OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}(?!\.\d)", ""),
    "phone": (
        rf"(?:{COUNTRY_CODE_PATTERN}?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}|\+\d(?:[ .-]?\d){{7,14}}",
        COUNTRY_CODE_PATTERN,
    ),
}
STRUCTURED_PII_PATTERN = (
    f"{WORD_START}(?:{'|'.join(pattern for pattern, _ in PATTERNS.values())}){WORD_END}"
)
DIGIT_KINDS = ("card", "national_id", "phone")
PHONE_DIGITS = 10


def extract_person_names(text: Column) -> Column:
    """Return the distinct words of the person names in ``text`` that follow a title or start with a known given name."""
    full_names = F.regexp_extract_all(text, F.lit(PERSON_PATTERN), 1)
    return F.array_distinct(
        F.flatten(F.transform(full_names, lambda full_name: F.split(full_name, " ")))
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches structured PII and any of ``names``, including standalone occurrences."""
    name_alternation = F.array_join(F.sort_array(names, asc=False), "|")
    combined_pattern = F.concat(
        F.lit(f"{STRUCTURED_PII_PATTERN}|{WORD_START}(?:"),
        name_alternation,
        F.lit(f"){WORD_END}"),
    )
    return F.when(F.size(names) > 0, combined_pattern).otherwise(
        F.lit(STRUCTURED_PII_PATTERN)
    )


def extract_mentions(text: Column, names: Column) -> Column:
    """Extract all mentions in order. Texts that fail a cheap prefilter skip the full regex and yield null."""
    may_have_mentions = (
        (F.size(names) > 0)
        | text.rlike("[0-9:=@]")
        | text.contains("AKIA")
        | text.contains("ASIA")
    )
    return F.when(
        may_have_mentions, F.regexp_extract_all(text, build_mention_pattern(names), 0)
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``value`` and ``identity``."""
    kind_cases = (
        F.when(
            mention.rlike(f"^(?:{pattern})$"),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract(mention, f"^{prefix_pattern}", 0).alias("lead"),
            ),
        )
        for kind, (pattern, prefix_pattern) in PATTERNS.items()
    )
    name_kind = F.when(mention.isin(ALL_GIVEN_NAMES), "given_name").otherwise(
        "family_name"
    )

    def add_value_and_identity(parsed: Column) -> Column:
        value = F.substr(mention, F.length(parsed["lead"]) + 1)
        digits = F.regexp_replace(value, "[^0-9]", "")
        identity = (
            F.when(parsed["kind"] == "phone", F.right(digits, F.lit(PHONE_DIGITS)))
            .when(parsed["kind"].isin(*DIGIT_KINDS), digits)
            .when(parsed["kind"] == "iban", F.replace(value, F.lit(" ")))
            .when(parsed["kind"] == "email", F.lower(value))
            .otherwise(value)
        )
        return parsed.withField("value", value).withField("identity", identity)

    return let(
        F.coalesce(
            *kind_cases, F.struct(name_kind.alias("kind"), F.lit("").alias("lead"))
        ),
        add_value_and_identity,
    )
