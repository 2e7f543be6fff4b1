"""Judge page addresses: explicit host and path rules first, a learned address model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path. It is fitted on the driver from a small labelled table of addresses and
travels with the tasks as one weight vector of fixed size.
"""

from __future__ import annotations

import functools
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from crustflow.llm.support import column

FEATURES = 1 << 15
GRAMS = (3, 4, 5)
#: Weight of a part's n-grams; hosts say more than paths.
PARTS = {"h": 1.0, "p": 0.4}
#: Log-odds of block for an address that shows nothing known.
PRIOR = -1.0

# Addresses with the verdict an editor would give. Block covers gambling, adult content, piracy, scams and spam;
# its hosts are made up after the usual naming of such sites. Allow has well-known sites and made-up local ones.
LABELLED_URLS = """
block http://royalcasino777.com/slots/free-spins
block https://www.luckyslotsonline.net/bonus
block http://pokerstake.biz/tournament
block https://vegas-roulette.info/play-now
block http://bestbettingtips.net/odds
block https://sportsbet-bonus.com/promo
block http://jackpotcity-games.org/casino
block https://bingo-betting.co/register
block http://betking24.com/live
block http://winbigcasino.ru/en
block http://hotcamgirls.tv/live
block https://xxxtubevideos.net/watch/81
block http://freesexchat.org/rooms
block https://pornclips-hd.com/video/552
block http://localsingles-hookup.com/join
block https://adultfriend-dating.net/profile/7
block http://nudecelebs-xxx.info/gallery
block http://sexypornstars.com/tags
block https://escortsnearyou.biz/city
block http://teenwebcams-adult.net/free
block http://torrentking.to/movies/2160p
block https://crackedgames-download.net/repack
block http://keygen-serials.ru/photoshop
block https://watchmoviesfree.to/stream/123
block http://warezforum.org/release
block https://piratestream.cc/series
block http://freemoviedownloads.biz/hd
block https://mp3-torrents.info/album
block http://thepirateproxy.net/search
block http://buyviagraonline.com/order
block https://discountpharmacy-rx.net/cialis
block http://cheapmedications.biz/no-prescription
block https://dietpills-miracle.com/buy
block http://weightlosssecret.info/keto
block https://canadian-pharmacy-pills.org/shop
block http://payday-loan-approval.com/apply
block https://fastcashloans.biz/no-credit-check
block http://quickmoney-online.info/work-from-home
block https://get-rich-trading.com/signals
block http://bitcoindoubler.io/invest
block https://crypto-giveaway-elon.net/claim
block http://binaryoptionsprofit.com/signup
block http://free-iphone-winner.com/claim
block https://prizewinner-survey.net/reward
block http://freegiftcards.click/generator
block http://secure-login-verify.top/account/update
block https://paypa1-account-limited.com/signin
block http://appleid-unlock-support.xyz/verify
block http://replicarolex-watches.com/sale
block https://fakedesignerbags.net/outlet
block http://cheap-sneakers-outlet.shop/discount
block https://buydiploma-degree.com/order
block http://buybacklinks-seo.com/packages
block https://spamblaster-email.net/bulk
block http://linkexchange-farm.info/directory
block https://cheaptrafficbot.com/clicks
block http://popunder-ads.click/redirect
block https://adserver-clicktrack.com/banner
block http://parkeddomains-forsale.com/buy
block http://article-spinner-spam.biz/seo
allow https://en.wikipedia.org/wiki/Sourdough
allow https://www.bbc.co.uk/news/science-environment-42
allow https://www.nytimes.com/section/world
allow https://www.theguardian.com/books/review
allow https://www.lemonde.fr/planete/article/2020
allow https://www.spiegel.de/wissenschaft/natur
allow https://elpais.com/cultura/2021
allow https://github.com/apache/spark
allow https://stackoverflow.com/questions/11227809
allow https://docs.python.org/3/library/json.html
allow https://developer.mozilla.org/en-US/docs/Web
allow https://arxiv.org/abs/1706.03762
allow https://www.nature.com/articles/d41586
allow https://www.nasa.gov/missions
allow https://www.who.int/health-topics
allow https://www.gov.uk/browse/driving
allow https://europa.eu/european-union
allow https://www.loc.gov/collections
allow https://www.gutenberg.org/ebooks/1342
allow https://archive.org/details/texts
allow https://www.imdb.com/title/tt0068646
allow https://www.allrecipes.com/recipe/banana-bread
allow https://www.chefkoch.de/rezepte/apfelkuchen
allow https://www.marmiton.org/recettes/tarte
allow https://www.nationalgeographic.com/animals
allow https://www.britannica.com/topic/democracy
allow https://www.khanacademy.org/math/algebra
allow https://www.mit.edu/education
allow https://www.ox.ac.uk/admissions
allow https://www.uni-heidelberg.de/studium
allow https://www.sorbonne-universite.fr/formations
allow https://www.weather.gov/forecast
allow https://www.meteofrance.com/previsions
allow https://www.bahn.de/fahrplan
allow https://www.openstreetmap.org/relation/62422
allow https://www.mayoclinic.org/diseases-conditions
allow https://www.nhs.uk/conditions/asthma
allow https://www.consumerreports.org/appliances
allow https://www.etsy.com/listing/pottery
allow https://www.ikea.com/gb/en/cat/bookcases
allow https://www.reuters.com/business/energy
allow https://www.economist.com/leaders
allow https://blog.mozilla.org/en/products
allow https://wordpress.org/support/article
allow https://www.eff.org/issues/privacy
allow https://www.redcross.org/take-a-class
allow https://www.unicef.org/education
allow http://riverside-primary-school.org/calendar
allow http://www.oldtownlibrary.org/opening-hours
allow http://gardening-for-beginners.net/tomatoes
allow http://www.stmaryschurch.org.uk/events
allow http://smithandsons-plumbing.com/contact
allow http://mountainhikingclub.ch/touren
allow http://www.village-bakery.fr/pains
allow http://ferienhaus-nordsee.de/buchen
allow http://restaurante-la-marina.es/carta
allow http://birdwatching-journal.net/2019/05
allow http://www.localhistorysociety.org/archive
allow http://cyclingroutes.info/netherlands
allow http://knittingpatterns.blog/scarf
allow http://www.dentist-greenstreet.com/team
allow http://chess-openings.org/sicilian
allow http://www.photography-notes.com/lenses
allow http://m.townhall.gov/permits/building
allow http://forum.astronomers.net/telescopes/thread-51
"""


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest fitting rule, NULL if none fits. Among equally long rules the first given wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


@functools.lru_cache(maxsize=100_000)
def _grams(part: str, kind: str) -> tuple[int, ...]:
    """Hashed n-grams of a host without its top-level domain, or of a path; every digit counts as 0."""
    told = part.rpartition(".")[0] if kind == "h" else part
    marked = f"{kind}<{told.translate(_DIGITS)}>".encode()
    return tuple({zlib.crc32(marked[:1] + marked[i : i + n]) % FEATURES for n in GRAMS for i in range(1, len(marked) - n + 1)})


_DIGITS = str.maketrans(string.digits, "0" * 10)


def _score(host: str, path: str, weights: np.ndarray) -> float:
    """Log-odds of block: the prior and the scaled effects of the n-grams of each part."""
    total = PRIOR
    for part, kind in ((host, "h"), (path, "p")):
        grams = _grams(part, kind)
        if grams:
            total += PARTS[kind] * float(weights[list(grams)].sum()) / len(grams) ** 0.5
    return total


def fit_url_model(labelled: Sequence[tuple[str, str, bool]], steps: int = 600, penalty: float = 0.0001) -> np.ndarray:
    """Weights of a logistic regression on (host, path, blocked) rows."""
    x, y = np.zeros((len(labelled), FEATURES)), np.zeros(len(labelled))
    for row, (host, path, blocked) in enumerate(labelled):
        y[row] = blocked
        for part, kind in ((host, "h"), (path, "p")):
            grams = list(_grams(part, kind))
            x[row, grams] += PARTS[kind] / max(1, len(grams)) ** 0.5
    used = np.flatnonzero(x.any(axis=0))
    x, fitted = x[:, used], np.zeros(len(used))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-x @ fitted - PRIOR))
        fitted -= 2.0 * (x.T @ (chance - y) / len(y) + penalty * fitted)
    weights = np.zeros(FEATURES)
    weights[used] = fitted
    return weights


def labelled_urls(table: str = LABELLED_URLS) -> list[tuple[str, str, bool]]:
    """(host, path, blocked) of a ``verdict url`` table."""
    rows = []
    for line in table.strip().splitlines():
        verdict, url = line.split(maxsplit=1)
        host, slash, path = url.partition("://")[2].partition("/")
        rows.append((host.lower(), slash + path.partition("?")[0].partition("#")[0], verdict == "block"))
    return rows


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled: Sequence[tuple[str, str, bool]] | None = None,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every address.

    ``verdict`` is that of the longest fitting rule, else the model's, which
    blocks when block is the likelier label. NULL addresses and those without
    ``://`` have an empty host and path, of which the model knows nothing, so
    they are allowed. Very long addresses are judged whole. Repeated rows are
    judged each, an empty table stays empty, and other columns are ignored.
    """
    weights = fit_url_model(labelled if labelled is not None else labelled_urls())

    @pandas_udf("string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series(["block" if _score(h, p, weights) > 0 else "allow" for h, p in zip(hosts, paths)], dtype=object)

    address = column(pages, url)
    found = pages.select(
        column(pages, page_id).alias("page_id"), url_host(address).alias("host"), url_path(address).alias("path")
    ).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    return found.withColumn("_judged", judged("host", "path")).select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_judged").alias("verdict"),
    )
