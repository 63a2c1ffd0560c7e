"""Name and text generators for synthetic data. No value refers to a real person or company."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from castline.functions.draws import RandomSampler

# A name is a prefix syllable followed by a suffix syllable.
NAME_PREFIXES = "al bar cal dar el fin gal har is jor kel lor mar nor or per quin ros sel tam val wen".split()
NAME_SUFFIXES = (
    "a by den dra ford ia ko ley lin mond na o ric sa son ta ton vin wick win".split()
)

# A company name is either one founder's name with a suffix or two names joined by a separator.
COMPANY_SUFFIXES = (" Group", " Media", " Studio", " Works", " Live", " Network")
COMPANY_SEPARATORS = (" and ", " & ", "-")

# Reserved example domains, so email can never reach a real recipient.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")

# Vocabulary for titles, descriptions and chat messages.
WORDS = """
    amber ancient arena autumn battle beacon brave bridge bright canyon castle circle clever cloud copper
    crystal dawn desert distant dragon dream eager echo ember empire evening falcon final forest frozen galaxy
    garden gentle golden harbor hidden hollow island journey jungle kingdom lantern legend little lucky marble
    meadow midnight mirror morning mountain north ocean orbit quest quiet rapid river rocket secret shadow
    signal silver spark spring stone storm summer swift thunder tower valley velvet voyage wander winter
""".split()

CAPITALISED_WORDS = [word.capitalize() for word in WORDS]
CAPITALISED_PREFIXES = [prefix.capitalize() for prefix in NAME_PREFIXES]


def _random_name_sql(
    sampler: RandomSampler, label: str, prefixes: list[str] = NAME_PREFIXES
) -> str:
    prefix = sampler.choice_sql(f"{label} opening", prefixes)
    suffix = sampler.choice_sql(f"{label} closing", NAME_SUFFIXES)
    return f"concat({prefix}, {suffix})"


def generate_nickname(sampler: RandomSampler, label: str) -> Column:
    """Generate a lowercase name followed by a number below 100."""
    return F.expr(
        f"concat({_random_name_sql(sampler, label)}, {sampler.below_sql(f'{label} number', 100)})"
    )


def generate_full_name(sampler: RandomSampler, label: str) -> Column:
    """Generate a lowercase `first.last` name with no digits."""
    return F.expr(
        f"concat({_random_name_sql(sampler, f'{label} first')}, '.', {_random_name_sql(sampler, f'{label} last')})"
    )


def generate_company_name(sampler: RandomSampler, label: str) -> Column:
    """Generate a fictitious company name."""
    founder, partner = (
        _random_name_sql(sampler, f"{label} {role}", CAPITALISED_PREFIXES)
        for role in ("founder", "partner")
    )
    suffix = sampler.choice_sql(f"{label} trade", COMPANY_SUFFIXES)
    separator = sampler.choice_sql(f"{label} join", COMPANY_SEPARATORS)
    ending = F.when(sampler.coin(f"{label} alone"), F.expr(suffix)).otherwise(
        F.expr(f"concat({separator}, {partner})")
    )
    return F.concat(F.expr(founder), ending)


def generate_token(sampler: RandomSampler, label: str) -> Column:
    """Generate a 16-character token. It is derived from the seed, so it is not cryptographically secure."""
    return F.expr(f"left(base64(unhex(md5(string({sampler.bits_sql(label)})))), 16)")


def title(sampler: RandomSampler, label: str, num_words: int) -> Column:
    """Generate a title of `num_words` capitalised words."""
    words_sql = ", ".join(
        sampler.choice_sql(f"{label} {i}", CAPITALISED_WORDS) for i in range(num_words)
    )
    return F.expr(f"concat_ws(' ', {words_sql})")


def generate_sentence(
    sampler: RandomSampler, label: str, min_words: int, max_words: int
) -> Column:
    """Generate a sentence of `min_words` to `max_words` words, with an initial capital and a full stop."""
    word_exprs = (
        sampler.choice_sql(f"{label} {i}", WORDS if i else CAPITALISED_WORDS)
        for i in range(max_words)
    )
    length_sql = f"int({min_words:d} + {sampler.below_sql(f'{label} length', max_words - min_words + 1)})"
    return F.expr(
        f"concat(concat_ws(' ', slice(array({', '.join(word_exprs)}), 1, {length_sql})), '.')"
    )
