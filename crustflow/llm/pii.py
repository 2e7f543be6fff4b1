"""Find and redact personal data: fixed formats first, then boosted trees over further candidates.

Four formats (e-mail, IP address, payment card, phone) are found by pattern and
check. Wider patterns then propose whatever looks like a number or a secret,
with many false alarms. Gradient-boosted trees score each candidate by its
form and the words before it, and a threshold per kind decides, which is set on
examples that the trees have not seen. They are trained with Spark ML on a small
labelled table and applied as SQL expressions inside the row, so documents are read once and never shuffled.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.llm.support import column, fresh

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("number", "secret")

# Possessive quantifiers and the look-behind keep the search linear in long runs of the same characters.
PATTERNS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z])[0-9](?:[\x20().-]{0,2}+[0-9]){8,}+",
    "secret": r"(?=[A-Za-z0-9])(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
#: A character that every match has; texts without it skip the pattern.
NEEDS = {"email": "@", "phone": "+"}

CONTEXT = 24
CONTEXT_WORDS = {
    "secret_word": r"(?i)(token|secret|passw|api.?key|auth|credential|private key|bearer)",
    "phone_word": r"(?i)(phone|tel\b|call|mobile|fax|cell|sms|whatsapp)",
    "identity_word": r"(?i)(card|visa|account|iban|ssn|passport|social security|tax id|member)",
    "plain_word": r"(?i)(order|invoice|version|isbn|page|item|commit|sha|build|part no|ticket|population)",
}

# Made-up examples of personal or secret (1) and harmless (0) spans: a label, a kind, phrases that may stand before
# the span, and forms of it. In a form # is any digit, ~ any hexadecimal digit and ^ any letter or digit; a number
# in braces repeats the sign before it. Every phrase is combined with every form.
EXAMPLES = """
1 | number | call me at ; phone: ; tel ; mobile ; my mobile is ; fax ; his cell is ; sms to ; whatsapp ; call | ### ### ####; (0)## #### ####; #####-###-###; ### #### #####; ###.###.####; ### ### ## ## ##
1 | number | card ; visa ending in ; account ; account: ; member id ; iban digits ; credit card no ; passport | #### #### #### ####; ####-####-####-####; #{12}; #{10}
1 | number | social security ; ssn ; ssn: ; tax id ; his ssn is | ###-##-####; ### ## ####; #{9}
0 | number | order ; invoice ; item ; part no ; ticket ; isbn ; page ; order no ; version | #{10}; 20##-###-#####; ### ### ### ###; 978-#-###-#####-#; ##.#.#####.####; ##-####-######
0 | number | the population was ; it counted ; a sum of ; between ; in ; rows ; pi is 3 ; dated ; about ; the years | #{9}; #{12}; #{15}; ### ### ### ###; 19## - 19## 20##; ##.##.20## ##.##; 20##-##-## ##.##.##; ##-##-##-##-##
1 | secret | token = "; token: ; api_key=; secret ; password: ; auth bearer ; private key ; credential = '; api key ; TOKEN= | ~{32}; ~{40}; ^{22}; ^{40}; ^{4}-^{4}-^{4}-^{4}-^{4}; sk_live_^{20}
0 | secret | commit ; sha ; build ; item ; at commit ; sha: ; in build ; page | ~{32}; ~{40}; ^{22}; 2019####-release-candidate-#
0 | secret | the word ; der ; ein ; see ; file ; a ; said ; token ; password ; the secret | internationalisation; Donaudampfschifffahrtsgesellschaft; anticonstitutionnellement; well-known-state-of-the-art; reset-instructions-page; chapter-##-of-the-annual-report; holiday-photos-20##-summer; aaaaaaaaaaaaaaaaaaaaaaaa
"""
SIGNS = {"#": "0123456789", "~": "0123456789abcdef", "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"}
#: Of so many phrases of an example, one is kept out of training and used to set the thresholds.
CALIBRATION_SHARE = 3


def labelled_spans(examples: str = EXAMPLES) -> list[tuple[float, str, str, str, bool]]:
    """(label, kind, text before, span, whether it is for calibration) of all examples, the same in every call."""
    rng, rows = random.Random(5), []
    for line in examples.strip().splitlines():
        label, kind, phrases, forms = line.split(" | ")
        for number, phrase in enumerate(phrases.split("; ")):
            # a phrase ends with the space before the span, unless a sign leads to it directly
            before = phrase if phrase[-1] in "\"'= " else phrase + " "
            for form in forms.split("; "):
                spelled = re.sub(r"(.)\{(\d+)\}", lambda m: m[1] * int(m[2]), form)
                value = "".join(rng.choice(SIGNS.get(c, c)) for c in spelled)
                rows.append((float(label), kind, before[-CONTEXT:], value, number % CALIBRATION_SHARE == CALIBRATION_SHARE - 1))
    return rows


def located(text: Column, found: Column, pattern: str) -> Column:
    """(start, end, value) of the matches ``found`` of a pattern, in code points, end exclusive.

    The pieces between the matches give their places. Only texts with a match are cut.
    """
    gaps = F.transform(F.split(text, pattern), lambda g: F.length(g))
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("v"), g.alias("g")))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["g"]
        end = start + F.length(step["v"])
        span = F.struct(start.alias("start"), end.alias("end"), step["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), nothing.alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(steps, begin, add, lambda acc: acc["out"])).otherwise(nothing)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def worth(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda acc, i: acc + worth(i))
    return total % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?+(?:\.|\z)){4}\z"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & passes_luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def features(value: Column, before: Column) -> dict[str, Column]:
    """Form of a candidate and signs in the text just before it, all as doubles."""
    size = F.length(value)
    digits = F.length(_digits(value))
    signs = {
        "size": size,
        "digits": digits,
        "digit_share": digits / F.greatest(size, F.lit(1)),
        "groups": F.size(F.split(value, r"[^0-9A-Za-z]+")),
        "mixed": value.rlike(r"[0-9][A-Za-z]|[A-Za-z][0-9]"),
        "hex": value.rlike(r"^[0-9a-fA-F]+\z"),
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        **{name: before.rlike(words) for name, words in CONTEXT_WORDS.items()},
    }
    return {name: sign.cast("double") for name, sign in signs.items()}


def _as_column(node, signs: list[Column]) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    test = signs[split.featureIndex()] <= F.lit(float(split.threshold()))
    return F.when(test, _as_column(node.leftChild(), signs)).otherwise(_as_column(node.rightChild(), signs))


class SpanModel:
    """Boosted trees over candidate spans, with a threshold per kind set on examples that training leaves out."""

    def __init__(self, spark: SparkSession, examples: str = EXAMPLES, rounds: int = 12, depth: int = 2):
        schema = "label double, kind string, before string, value string, calibration boolean"
        table = spark.createDataFrame(labelled_spans(examples), schema).coalesce(1)
        signs = features(F.col("value"), F.col("before"))
        table = table.select("label", "kind", "calibration", *[c.alias(n) for n, c in signs.items()]).cache()
        vectors = VectorAssembler(inputCols=list(signs), outputCol="features").transform(table.filter("not calibration"))
        fitted = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7).fit(vectors)
        self.trees = [(w, t._call_java("rootNode")) for w, t in zip(fitted.treeWeights, fitted.trees)]
        scored = table.filter("calibration").select("kind", "label", self.margin([F.col(n) for n in signs]).alias("margin")).collect()
        table.unpersist()
        self.thresholds = {
            kind: self._threshold([(r.margin, r.label) for r in scored if r.kind == kind]) for kind in ADDED_KINDS
        }

    @staticmethod
    def _threshold(scored: list[tuple[float, float]]) -> float:
        """The middle of the gap at which the fewest labelled candidates are judged wrongly; the higher one in a tie."""
        margins = sorted({m for m, _ in scored})
        cuts = [(a + b) / 2 for a, b in zip(margins, margins[1:])] or [0.0]
        return min(cuts, key=lambda cut: (sum((m > cut) != (y > 0.5) for m, y in scored), -cut))

    def margin(self, signs: list[Column]) -> Column:
        total = F.lit(0.0)
        for weight, root in self.trees:
            total = total + F.lit(float(weight)) * _as_column(root, signs)
        return total

    def selects(self, kind: str, value: Column, before: Column) -> Column:
        return self.margin(list(features(value, before).values())) > self.thresholds[kind]


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """``docs`` with an array of (kind, start, end, value) in ``output``, ordered by kind and start.

    Places count code points, ends are exclusive. Kinds are those of the fixed
    formats, then ``number`` and ``secret`` for spans that the trees select;
    these never overlap a fixed format or each other. Every whole text is
    searched. NULL and empty texts have no spans. A column that is already
    called ``output`` is replaced.
    """
    model = SpanModel(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() != output.lower()]
    kinds = [*BASE_KINDS, *ADDED_KINDS]
    content, base, numbers, *found = fresh(docs, "_content", "_base", "_numbers", *[f"_found_{k}" for k in kinds])
    rows = docs.select(*[column(docs, c) for c in kept], F.coalesce(column(docs, text), F.lit("")).alias(content))
    none = F.array().cast("array<string>")

    def extracted(kind: str) -> Column:
        matches = F.regexp_extract_all(F.col(content), F.lit(PATTERNS[kind]), F.lit(0))
        return F.when(F.contains(F.col(content), F.lit(NEEDS[kind])), matches).otherwise(none) if kind in NEEDS else matches

    rows = rows.withColumns({name: extracted(kind) for kind, name in zip(kinds, found)})

    def named(kind: str, spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))
        )

    def place(kind: str) -> Column:
        return located(F.col(content), F.col(found[kinds.index(kind)]), PATTERNS[kind])

    def checked(kind: str) -> Column:
        return named(kind, F.filter(place(kind), lambda s: CHECKS[kind](s["value"])))

    rows = rows.withColumn(base, F.concat(*map(checked, BASE_KINDS)))

    def added(kind: str, taken: Column) -> Column:
        def chosen(s: Column) -> Column:
            free = ~F.exists(taken, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
            first = F.greatest(s["start"] - CONTEXT, F.lit(0))
            before = F.substr(F.col(content), first + 1, s["start"] - first)
            return free & model.selects(kind, s["value"], before)

        return named(kind, F.filter(place(kind), chosen))

    rows = rows.withColumn(numbers, F.concat(F.col(base), added("number", F.col(base))))
    spans = F.concat(F.col(numbers), added("secret", F.col(numbers)))
    return rows.select(*["`" + c.replace("`", "``") + "`" for c in kept], spans.alias(output))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first to start stands for all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when(s["start"] >= acc["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise(F.lit(""))
        pieces = F.concat(acc["pieces"], F.array(gap, mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), pieces.alias("pieces"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    joined = F.aggregate(
        ordered, begin, cut, lambda acc: F.concat(F.array_join(acc["pieces"], ""), F.substr(text, acc["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, joined).otherwise(text)
