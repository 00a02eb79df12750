"""A small table of labelled addresses to start a URL filter with.

The words stand for kinds of pages that a text corpus does without, and for
everyday subjects in four languages. Each makes a few addresses, with prefixes
and endings that both sides share, so that only the words tell them apart. There
are more allowed ones: an address that resembles nothing known is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Gambling; adult; dubious medicine; loans and scams; pirated or fake goods; spam and malware.
BLOCKED = """
casino poker roulette jackpot slots betting bets bingo lottery blackjack gambling sportsbook winbig luckyspin
porn xxx sex adult escort escorts nude webcamgirls hentai milf erotic fetish onlyhot hookup
pills viagra cialis pharmacy steroids weightloss dietpills cheapmeds painkillers botox tramadol slimfast
payday loans quickcash moneyfast getrich doubler airdrop giveaway prize freegift bitcoinprofit forexsignals
torrent warez keygen cracked serials replica fakewatches counterfeit freemovies streamfree nulled modapk
spam backlinks linkfarm clickbait popups adserver tracker malware phishing bulkmail trafficbot seoboost
""".split()

ALLOWED = """
garden library museum school university science history weather recipes travel books music theatre poetry biology physics
chemistry mathematics astronomy geology medicine hospital nursing dentist veterinary city council parliament court justice police
railway airport harbour bridges cycling hiking climbing football tennis swimming chess puzzles kitchen bakery coffee cheese
farming forestry fishing gardening carpentry knitting pottery painting photography cinema radio newspaper magazine journal archive
software databases compiler networks robotics energy climate recycling housing architecture engineering economics banking insurance
family children parents teachers students careers volunteers charity church philosophy language grammar dictionary translation
schule garten bibliothek stadt verein gesundheit wissenschaft geschichte reise rezepte wetter zeitung kinder sprache handwerk
ecole jardin bibliotheque mairie sante cuisine voyage histoire musique cinema meteo journal enfants langue artisan
escuela jardin biblioteca ciudad salud cocina viajes historia musica cine tiempo periodico familia idioma artesano
animals birds horses dogs cats insects flowers trees mountains rivers oceans islands desert volcano planets
""".split()

SHARED = ("online", "best", "my", "world", "info", "24", "free", "club", "shop", "top", "blog", "the")


def labelled_addresses(spark: SparkSession, blocked: list[str] = BLOCKED, allowed: list[str] = ALLOWED) -> DataFrame:
    """(url, blocked) made from the words: alone, joined with a shared part, and in the path."""
    rows = []
    for label, words in ((1, blocked), (0, allowed)):
        for i, word in enumerate(words):
            before, after = SHARED[i % len(SHARED)], SHARED[(i * 5 + 3) % len(SHARED)]
            rows += [f"{label} https://www.{word}.example/", f"{label} http://{before}-{word}.example/{after}/{i}", f"{label} https://{word}{after}.example/{before}",
                     f"{label} https://{before}{after}.example/{word}/{i}.html"]
    row = F.split(F.col("row"), " ")
    return spark.range(1).select(F.explode(F.split(F.lit("\n".join(rows)), "\n")).alias("row")).select(row[1].alias("url"), row[0].cast("int").alias("blocked"))
