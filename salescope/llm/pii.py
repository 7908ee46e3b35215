"""Replace personal data in texts by format-preserving pseudonyms.

E-mail addresses, payment card numbers, bank accounts (IBAN), social security numbers, phone
numbers, IP addresses and dates are found in the text, validated, and permuted within their own
format by a keyed Feistel network: digits stay digits, letters stay letters, card and account numbers
keep valid check digits and dates stay dates. The
permutation depends on the key and the value alone, so equal values get equal pseudonyms in every
document, however they are punctuated, and different values never collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
START = r"(?<![\w.+-])"
# A card may be followed by "-" and its security code or expiry date.
CARD_END = r"(?:(?![\w-])|(?=-(?:\d{3,4}|\d\d/\d\d)(?![\w-])))"
CARD_RUN = START + r"\d(?:[ -]?\d){12,18}(?![\w-])"
# Usual groupings, also looked for between other numbers.
CARD_GROUPS = (r"\d{13,19}", r"(?:[3-6]\d|2[2-7])\d\d(?:[ -]\d{4}){3}",
               r"(?:[3-6]\d|2[2-7])\d\d(?:[ -]\d{4}){3}[ -]\d{1,3}", r"3\d{3}[ -]\d{6}[ -]\d{4,5}")
PHONE = (r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
         r"|(?<![\w+])\+(?!1)\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w)"
         r"|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])")
# Ten digits without separators, if area code and exchange are possible ones.
PHONE += r"|(?<![\w.+-])[2-9]\d\d[2-9]\d{6}(?![\w-]|\.\d)"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
DATE = r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})(?![\w/-])"
SSN = r"(?<![\w-])(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
# Global, private and link-local addresses; other colons between digits are times or slices.
IPV6 = (r"(?<![\w:.])(?:[23][0-9A-Fa-f]|[Ff][CcDdEe])[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{1,4}){7}"
        r"|(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:]|\.\d)")

# Length of the account numbers of each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC",
    32: "LC", 33: "RU"}
IBAN = r"(?<!\w)(?:%s)(?!\w)" % "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items())
BEFORE_CARDS = (EMAIL, DATE, IBAN, IPV6, SSN, IPV4)
PERSONAL = "|".join((*BEFORE_CARDS, PHONE))

# Dates are permuted among these days: 17 x 4297 of them.
FIRST_DAY, LAST_DAY, DAY_FACTORS = "1900-01-01", "2099-12-31", (17, 4297)
# Social security numbers have 898 areas (1 to 899 without 666), 99 groups and 9999 serials.
SSN_FACTORS = (898, 99 * 9999)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_ALPHABETS = ("0123456789", "abcdef")


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times in one expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digest(key: str, purpose: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(purpose), step, value), 256)


def _hex_number(digest: Column, start, length: int) -> Column:
    return F.conv(F.substring(digest, start, length), 16, 10).cast("bigint")


def permute_number(number: Column, factors: tuple[int, int], key: str, purpose: str) -> Column:
    """Keyed permutation of 0 .. a * b - 1: the quotient and the remainder take turns in being
    shifted by a keyed hash of the other."""
    a, b = factors
    halves = F.struct(F.floor(number / b).cast("bigint").alias("moved"),
                      (number % b).cast("bigint").alias("other"))

    def turn(half, step):
        size = F.when(step % 2 == 1, F.lit(a)).otherwise(F.lit(b))
        shift = _hex_number(_digest(key, purpose, step, half["other"].cast("string")), F.lit(1), 12)
        return F.struct(half["other"].alias("moved"),
                        ((half["moved"] + shift) % size).alias("other"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn,
                       lambda half: half["moved"] * b + half["other"])


def permute_characters(value: Column, key: str, purpose: str,
                       alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Keyed permutation of the strings that have characters of the same alphabets (digits, small
    and capital ASCII letters) in the same places as ``value``; other characters stay."""
    cut = F.ceil(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), cut).alias("moved"),
                      F.substring(value, cut + 1, F.length(value)).alias("other"))

    def shifted(c, by):
        out = c
        for alphabet in alphabets:
            at = F.instr(F.lit(alphabet), c) - 1
            out = F.when(c.between(alphabet[0], alphabet[-1]), F.substring(
                F.lit(alphabet), ((at + by) % len(alphabet) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    def turn(half, step):
        moved = _let(_digest(key, purpose, step, half["other"]), lambda digest: F.array_join(
            F.transform(F.split(half["moved"], ""), lambda c, i: shifted(
                c, _hex_number(digest, (i % 16) * 4 + 1, 4))), ""))
        return F.struct(half["other"].alias("moved"), moved.alias("other"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn,
                       lambda half: F.concat(half["moved"], half["other"]))


def _in_place(value: Column, digits: Column, slot: str = "[0-9]") -> Column:
    """``value`` with its digits (or what else ``slot`` matches) replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(value, ""), start, lambda done, c: F.when(
        c.rlike(slot),
        F.struct(F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"),
                 (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"])


def valid_check_digit(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def personal_pattern(text: Column) -> Column:
    """The pattern of all personal data in ``text``. It names the text's valid card numbers, since
    a pattern cannot tell where a card ends and a date or security code after it begins."""
    found = [F.regexp_extract_all(text, F.lit(CARD_RUN + r"(?!/\d)"), F.lit(0))]
    found += [F.regexp_extract_all(text, F.lit(f"{START}(?=({card}){CARD_END})"), F.lit(1))
              for card in CARD_GROUPS]
    found.append(F.regexp_extract_all(text, F.lit(CARD_RUN), F.lit(0)))
    valid = F.filter(F.array_distinct(F.concat(*found)),
                     lambda card: valid_check_digit(F.regexp_replace(card, r"\D", "")))
    named = _let(valid, lambda cards: F.when(F.size(cards) > 0, F.concat(
        F.lit("|".join((*BEFORE_CARDS, f"{START}(?:"))), F.array_join(cards, "|"),
        F.lit(f"){CARD_END}|{PHONE}"))))
    return F.coalesce(F.when(text.rlike(r"\d(?:[ -]?\d){12}"), named), F.lit(PERSONAL))


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_characters(name, key, "email"),
                    F.substring(value, F.length(name) + 1, F.length(value)))


def _card(digits: Column, value: Column, key: str) -> Column:
    body = permute_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return _in_place(value, _let(body, lambda b: F.get(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))),
        valid_check_digit), F.lit(0))))


def _phone(value: Column, key: str) -> Column:
    """The country code after ``+`` stays."""
    country = F.regexp_extract(value, r"^\+(?:1|\d{1,3}(?=\D)|\d{2})", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _in_place(rest, permute_characters(
        F.regexp_replace(rest, r"\D", ""), key, "phone")))


def _account_remainder(code: Column) -> Column:
    """An account number modulo 97, its country and check digits last and letters read as 10 to 35."""
    moved = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda n, c: (F.when(
        c.between("0", "9"), n * 10 + c.try_cast("int")).otherwise(n * 100 + F.ascii(c) - 55) % 97).cast("int"))


def _iban(value: Column, key: str) -> Column:
    """Country and the kind of each character stay; the check digits are computed anew."""
    def moved(code: Column) -> Column:
        country = F.substring(code, 1, 2)
        account = permute_characters(F.substring(code, F.lit(5), F.length(code)), key, "iban")
        return _let(account, lambda a: F.concat(country, F.lpad((F.lit(98) - _account_remainder(
            F.concat(country, F.lit("00"), a))).cast("string"), 2, "0"), a))

    return _let(F.replace(value, F.lit(" "), F.lit("")), lambda code: F.when(
        _account_remainder(code) == 1, _in_place(value, moved(code), "[^ ]")))


def _ipv6(value: Column, key: str) -> Column:
    """The first group, which tells the kind of address, stays; letters become small."""
    return F.concat(F.lower(F.substring(value, 1, 4)), permute_characters(
        F.lower(F.substring(value, F.lit(5), F.length(value))), key, "ipv6", HEX_ALPHABETS))


def _ssn(digits: Column, value: Column, key: str) -> Column:
    area, group, serial = (F.substring(digits, at, n).cast("bigint") for at, n in ((1, 3), (4, 2), (6, 4)))
    number = ((F.when(area > 666, area - 2).otherwise(area - 1)) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        place = F.floor(n / SSN_FACTORS[1])
        return F.format_string("%03d%02d%04d", F.when(place >= 665, place + 2).otherwise(place + 1),
                               F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    return _in_place(value, _let(permute_number(number, SSN_FACTORS, key, "ssn"), written))


def _ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda n, p: n * 256 + p)
    return F.when(F.forall(parts, lambda p: p < 256), _let(
        permute_number(number, (1 << 16, 1 << 16), key, "ipv4"), lambda n: F.array_join(
            F.transform(F.array(*[F.lit(1 << s) for s in (24, 16, 8, 0)]),
                        lambda unit: (F.floor(n / unit) % 256).cast("string")), ".")))


def _date(value: Column, key: str) -> Column:
    """ISO dates, and slashed dates read as month/day/year or else as day/month/year."""
    first, last = F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")

    def moved(pattern: str, form: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        return F.when(day.between(first, last), F.date_format(F.date_add(first, permute_number(
            F.datediff(day, first).cast("bigint"), DAY_FACTORS, key, "date").cast("int")), form))

    return F.when(value.contains("-"), moved("yyyy-MM-dd", "yyyy-MM-dd")).otherwise(
        F.coalesce(moved("M/d/yyyy", "MM/dd/yyyy"), moved("d/M/yyyy", "dd/MM/yyyy")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if it fails its validation."""
    digits = F.regexp_replace(value, r"\D", "")
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike("^[A-Z]{2}"), _iban(value, key))
            .when(value.contains(":"), _ipv6(value, key))
            .when(value.rlike(f"^(?:{SSN})$"), _ssn(digits, value, key))
            .when(value.rlike(f"^(?:{IPV4})$"), _ipv4(value, key))
            .when((F.length(digits) >= 13) & valid_check_digit(digits), _card(digits, value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``personal_values``, how many were.

    Values that fail validation (a wrong check digit, an impossible date or address) stay as
    they are. A null text stays null with count 0; an existing ``personal_values`` column is
    replaced.
    """
    source = F.col(text)
    # Names longer than any column of the input clash with none.
    wide = "_" * max(map(len, docs.columns))
    pattern, found, new = (F.col(f"{wide}{name}") for name in ("pattern", "found", "new"))
    finds = F.when(pattern.isNotNull(), F.regexp_extract_all(source, pattern, F.lit(0)))
    # Texts without a find are passed on untouched; the others are cut at the finds and rejoined.
    out = docs.withColumn(f"{wide}pattern", F.when(source.rlike("[0-9@]"), personal_pattern(source)))
    out = out.withColumn(f"{wide}found", F.when(F.size(finds) > 0, finds))
    out = out.withColumn(f"{wide}new", F.transform(found, lambda v: pseudonym(v, key)))
    values = F.zip_with(new, found, lambda changed, old: F.coalesce(changed, old))
    joined = F.array_join(F.zip_with(F.split(source, pattern, -1), values, lambda piece, value:
                                     F.concat(piece, F.coalesce(value, F.lit("")))), "")
    return (out.withColumn(text, F.when(found.isNotNull(), joined).otherwise(source))
            .withColumn("personal_values", F.coalesce(F.size(F.filter(
                new, lambda v: v.isNotNull())), F.lit(0)))
            .drop(*(f"{wide}{name}" for name in ("pattern", "found", "new"))))
