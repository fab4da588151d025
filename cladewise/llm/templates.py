"""Tokenize texts and build templates that replace numbers, names and units with typed placeholders.

Case, spacing and punctuation are ignored. Everything is implemented as Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    zip_with,
)

# Scripts written without spaces, where each letter is tokenized as a word: Thai, Lao, Burmese,
# Khmer, kana and Han. LETTERS_PER_WORD of their letters roughly equal one word in other scripts.
UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
LETTERS_PER_WORD = 2
# Listing a-z first is a fast path that lets most letters skip the unspaced-script check.
WORD_OR_NUMBER = (
    r"[a-z[\p{L}\p{M}&&[^"
    + UNSPACED_SCRIPTS
    + r"]]]+|[0-9]+(?:[.,][0-9]+){0,8}|\p{L}\p{M}*"
)
NON_OPERATOR_PATTERN = r"[^\p{Sm}*/^%()-]+"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, weight, volume, time, money and proportion. Plurals in "s" also match.
UNITS = """mm cm m km millimeter centimeter meter kilometer metre kilometre inch inches foot feet ft
    yard mile mph mg g kg gram kilogram ounce oz pound lb ton tonne ml l liter litre gallon cup
    second minute hour day week month year cent dollar euro yen percent degree""".split()
# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_STARTERS = """a after all an and as at before but by calculate each every find for from given he her
    his how if in is it its of on she so suppose that the their then there these they this to we
    what when where which while who why with you""".split()


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two arrays of equal length: its ``words`` and their ``template``."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        return (
            when(_is_number(word), NUMBER)
            .when(word.isin(*UNITS, *(f"{unit}s" for unit in UNITS)), UNIT)
            .when(
                (raw_word == word)
                | word.isin(SENTENCE_STARTERS)
                | (raw_word == upper(raw_word)),
                word,
            )
            .otherwise(NAME)
        )

    # Sharp s uppercases to "SS", so normalise it for case-insensitive matching.
    text = replace("text", lit("ß"), lit("ss"))
    return (
        df.withColumn("written", regexp_extract_all(text, lit(WORD_OR_NUMBER), 0))
        .withColumn("words", transform("written", lambda word: lower(word)))
        .withColumn("template", zip_with("written", "words", to_template_token))
        .drop("text", "written")
    )


def with_operators(df: DataFrame) -> DataFrame:
    """Apply :func:`with_template` and add ``signs``, the operators that precede each word."""
    separators = split("text", WORD_OR_NUMBER)
    operators = transform(
        separators, lambda sep: regexp_replace(sep, NON_OPERATOR_PATTERN, "")
    )
    normalised = transform(operators, lambda op: translate(op, "×÷−", "*/-"))
    return with_template(df.withColumn("signs", normalised))


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``cuts``: the start offset of each term in the template, followed by the end offset.

    A term is a single word or a run of consecutive numbers or names, such as "1/2" or "Mary Ann".
    """

    def is_term_start(index: Column) -> Column:
        token = get("template", index)
        return ~token.isin(NUMBER, NAME) | ~token.eqNullSafe(get("template", index - 1))

    indices = sequence(lit(0), array_size("template"))
    return df.withColumn("cuts", F.filter(indices, is_term_start))


def term_values(words: Column, offsets: Column) -> Column:
    """Return the values of the terms between ``offsets``. ``words`` starts at the first offset.

    A name is identified by its last word, since its first may be capitalised only because it
    starts a sentence.
    """

    def extract_value(offset: Column, index: Column) -> Column:
        term_words = F.slice(
            words, offset - offsets[0] + 1, offsets[index + 1] - offset
        )
        last_word = try_element_at(term_words, lit(-1))
        return when(_is_number(last_word), array_join(term_words, " ")).otherwise(
            last_word
        )

    return transform(
        F.slice(offsets, 1, greatest(array_size(offsets) - 1, lit(0))), extract_value
    )


def _is_number(word: Column) -> Column:
    # Tokens never start with punctuation, so only those starting with a digit sort before ":".
    return (word < ":") | word.isin(NUMBER_WORDS)
