"""Mixing a corpus to target shares of its sources, languages and topics.

Targets for several groupings at once rarely fit any simple weighting. Raking
(iterative proportional fitting) adjusts the weight of every combination to
one grouping after the other until all targets hold, and each document is then
kept with its combination's probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.tables import stored, without

MARGINS = ("source", "lang", "topic")

# Words that tell what a text is about, in English, German, French and Spanish. A final "s" may follow.
TOPIC_WORDS = {
    "business": """bank budget company customer economy industry investment investor market profit revenue sale shareholder trade
        aktie gewinn handel industrie kunde kunden markt umsatz unternehmen wirtschaft
        banque bénéfice client commerce entreprise économie investissement marché
        banco beneficio cliente comercio economía empresa inversión mercado ventas""",
    "culture": """actor album artist concert film gallery literature museum music novel painting poem poetry song theatre theater
        dichter gedicht gemälde konzert künstler kunst lied literatur musik roman schauspieler
        acteur artiste chanson littérature musée musique peinture poème poésie théâtre
        artista canción concierto literatura museo música novela película pintura poesía teatro""",
    "health": """cancer clinical disease doctor health hospital infection medical medicine nurse patient surgery symptom therapy treatment vaccine
        arzt ärzte behandlung gesundheit impfung krankenhaus krankheit medizin patienten therapie
        hôpital infirmier maladie médecin médecine santé symptôme traitement vaccin
        enfermedad enfermera médico medicina paciente salud síntoma tratamiento vacuna""",
    "law": """attorney constitution contract court defendant judge jury law lawsuit lawyer legal plaintiff statute verdict
        anwalt gericht gesetz gesetze klage recht richter urteil vertrag
        avocat contrat jugement juridique loi procès tribunal
        abogado contrato demanda juez jurídico ley leyes sentencia""",
    "politics": """campaign congress democracy election government minister parliament party policy politician president senate vote voter
        abgeordnete bundestag demokratie kanzler partei parteien politik regierung wahl wahlen
        démocratie élection gouvernement ministre parlement politique président
        congreso democracia elecciones gobierno ministro parlamento partido política presidente""",
    "science": """astronomy atom biology chemistry experiment galaxy hypothesis laboratory molecule physics planet research scientist species theory
        biologie chemie forscher forschung labor molekül physik wissenschaft wissenschaftler
        chercheur chimie expérience laboratoire molécule physique recherche scientifique
        biología científico ciencia física investigación laboratorio molécula química""",
    "sport": """athlete ball championship coach football game goal league match olympic player season soccer stadium team tennis tournament
        fußball mannschaft meisterschaft saison spiel spieler stadion tor trainer
        but championnat entraîneur équipe joueur stade tournoi
        campeonato entrenador equipo estadio fútbol jugador jugadores partidos torneo""",
    "technology": """algorithm app browser code computer data database device internet network processor program programming server software website
        anwendung daten datenbank gerät netzwerk programm rechner
        appareil données logiciel ordinateur programmation réseau serveur
        aplicación datos dispositivo ordenador programación red servidor""",
}

# A text is about a topic if at least this share of its words belongs to it.
TOPIC_SHARE = 0.01


def _any_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that branches letter by letter, so that few are tried at each place."""
    rests: dict[str, list[str]] = {}
    for word in words:
        rests.setdefault(word[:1], []).append(word[1:])
    ends = rests.pop("", None)
    branches = "|".join(letter + _any_of(rest) for letter, rest in sorted(rests.items()))
    return f"(?:{branches})" + "?" * bool(ends) if branches else ""


def text_topic(text: Column, tokens: Column, topics: dict[str, str] = TOPIC_WORDS) -> Column:
    """The topic that most of the words in ``text`` belong to, or ``other`` if they are too few of its ``tokens``."""
    words = {name: sorted(set(listed.split())) for name, listed in topics.items()}
    pattern = rf"(?<!\p{{L}})({_any_of(sorted(set().union(*words.values())))})s?(?!\p{{L}})"
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), F.lit(1))

    def best(found: Column) -> Column:
        counts = [F.struct(F.size(F.filter(found, lambda word: word.isin(own))).cast("double").alias("n"), F.lit(name).alias("topic")) for name, own in words.items()]
        return F.array_max(F.array(F.struct((TOPIC_SHARE * tokens).alias("n"), F.lit("other").alias("topic")), *counts))["topic"]

    # As the only element of an array, the words are searched for once and counted for each topic.
    return F.transform(F.array(found), best)[0]


def token_weight(text: Column) -> Column:
    """Words of a text, as a measure of the tokens that training would see."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("double")


def smoothed_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """(margin, target): each value's share of all tokens, raised to ``power`` and scaled to sum to one."""
    totals = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("lifted"))
    return totals.select(margin, (F.col("lifted") / F.sum("lifted").over(Window.partitionBy())).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, rounds: int = 40, tolerance: float = 0.005) -> DataFrame:
    """Add ``probability`` to the cells, so that the kept tokens' shares meet the targets of every margin.

    ``cells`` has one row for each combination of the margins, with its
    ``tokens``; ``targets`` has (margin, target share) tables. The kept tokens
    sum to the share ``budget`` of all tokens as far as no document has to be
    repeated: probabilities stay at most 1, and what a full cell can't give is
    taken from others in the same margin. It ends when no share is off by more
    than ``tolerance``, when five more rounds hardly help, as with targets that
    can't be met together, or after ``rounds``.
    """
    for margin, target in targets.items():
        wanted = target.select(F.col(margin).alias("value"), F.col("target").alias(f"{margin}_target"))
        cells = cells.join(wanted, F.col(margin).eqNullSafe(F.col("value")), "left").drop("value").fillna(0.0, f"{margin}_target")
    everything = F.sum("tokens").over(Window.partitionBy())
    cells = stored(cells.withColumn("wanted", budget * everything).withColumn("probability", F.lit(float(budget))), "cells")
    worst = float("inf")
    for first in range(0, rounds, 5):
        for _ in range(5):
            for margin in targets:
                given = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(margin))
                factor = F.when(given > 0, F.col(f"{margin}_target") * F.col("wanted") / given).otherwise(0.0)
                cells = cells.withColumn("probability", F.least(F.lit(1.0), F.col("probability") * factor))
        cells = stored(cells, f"cells-{first}")
        off = F.greatest(*[
            F.abs(F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(m)) / F.col("wanted") - F.col(f"{m}_target"))
            for m in targets
        ])
        before, worst = worst, cells.select(off.alias("off")).agg(F.max("off")).first()[0] or 0.0
        if worst <= tolerance or worst > 0.9 * before:
            break
    return cells


def mix_sources(
    documents: DataFrame,
    budget: float = 0.5,
    power: float = 0.7,
    targets: dict[str, DataFrame] | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
    seed: int = 17,
    topic: str | None = None,
) -> DataFrame:
    """Add ``topic``, ``tokens``, ``probability`` and ``kept`` to every document.

    Without ``targets`` (tables of a margin's values and shares), each of
    source, language and topic gets its share of tokens raised to ``power``,
    which lifts small groups. ``kept`` compares a document's probability with
    a number drawn from its id and ``seed``, so that a repeated run, or a
    repeated row, gets the same answer.

    Topics are those in the column ``topic``, if it is given, and else follow
    from the words of the whole text.

    Null sources and languages count as values of their own; empty and null
    texts weigh one token. Input columns with the result's names are replaced.
    """
    kept = without(documents, "topic", "tokens", "probability", "kept").columns
    tokens = token_weight(F.col(text))
    weighed = stored(documents.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("source"), F.col("lang"),
        (F.col(topic) if topic else text_topic(F.col(text), tokens)).alias("topic"), tokens.alias("tokens"), F.xxhash64(doc_id, F.lit(seed)).alias("draw"),
    ), "weighed")
    cells = stored(weighed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "tokens")
    cells = rake(cells, targets or {margin: smoothed_targets(cells, margin, power) for margin in MARGINS}, budget)
    same = F.lit(True)
    for margin in MARGINS:
        same = same & F.col(f"d.{margin}").eqNullSafe(F.col(f"c.{margin}"))
    number = F.call_function("shiftrightunsigned", "d.draw", F.lit(11)) / float(1 << 53)
    return weighed.alias("d").join(cells.alias("c"), same, "left").select(
        "d.row.*", "d.topic", "d.tokens", "c.probability", (number < F.col("c.probability")).alias("kept")
    )
