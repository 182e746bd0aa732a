"""Line-first cleaning of texts, in DataFrame functions only.

Each line stands or falls by itself, on its punctuation, as navigation or as
boilerplate. What is left is the text; documents that lose too much go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that part words, as a pattern's set, and as text.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
#: Marks that sentences have few of: menus, tables, shouting and decoration have one for every word or so.
MARKS = r"[!#*$%&|<>=_~^»›·•]"
#: Menu entries and notices in English, German, French and Spanish, as patterns.
MENU_ENTRIES = (
    r"home|menu|search|log ?in|log ?out|sign ?(in|up)|register|subscribe|share( this)?|tweet|print|next|previous|back( to top)?|read more|"
    r"skip to (main )?content|contact( us)?|about( us)?|site ?map|"
    r"startseite|menü|suche|anmelden|abmelden|registrieren|abonnieren|teilen|drucken|weiter|zurück|nach oben|weiterlesen|mehr lesen|"
    r"zum inhalt( springen)?|kontakt|über uns|impressum|"
    r"accueil|recherche(r)?|connexion|déconnexion|se connecter|s['’]inscrire|s['’]abonner|partager|imprimer|suivant|précédent|retour|haut de page|"
    r"lire la suite|aller au contenu|(nous )?contacter|contactez-nous|à propos|plan du site|mentions légales|"
    r"inicio|menú|buscar|iniciar sesión|cerrar sesión|regístrate|registrarse|suscribirse|compartir|imprimir|siguiente|anterior|volver( arriba)?|"
    r"leer más|saltar al contenido|contacto|sobre nosotros|quiénes somos|mapa del sitio|aviso legal"
)
NOTICES = (
    r"all rights reserved|terms (of (use|service)|and conditions)|privacy policy|(we|site) uses? cookies|accept (all )?cookies|"
    r"enable javascript|lorem ipsum|licensed under|"
    r"alle rechte vorbehalten|allgemeine geschäftsbedingungen|nutzungsbedingungen|datenschutzerklärung|verwende[nt] cookies|(alle )?cookies akzeptieren|"
    r"tous droits réservés|conditions (générales )?(de vente|d['’]utilisation)|politique de confidentialité|utilis(e|ons) des cookies|accepter (tous )?les cookies|"
    r"todos los derechos reservados|términos y condiciones|condiciones de uso|política de privacidad|utiliza(mos)? cookies|aceptar (todas )?las cookies"
)
NAVIGATION = rf"(?iu)^[^\pL\pN]*({MENU_ENTRIES})[^\pL\pN]*$"
BOILERPLATE = rf"(?iu)(?<!\pL)({NOTICES})(?!\pL)"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with counts of its whole text, which replace columns of their names.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in runs of three that occur twice or more, the
    first time included. A null text counts as empty.

    Runs of three are compared by hash. Sorted together with their places, in
    one number, equal ones come to lie side by side. The place takes bits of the
    hash, more of them the longer the text; so the few runs found that way are
    sorted again by their whole hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.withColumns(
        {
            "_count_words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
            "_count_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        }
    )
    words, n = F.col("_count_words"), F.size("_count_words")
    counted = counted.withColumn("_count_bits", F.ceil(F.log2(n + F.lit(2))).cast("int"))
    low = F.expr("shiftleft(1L, _count_bits) - 1L")

    hashed = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    place = lambda x: x.bitwiseAND(low)

    def repeated(column: str, key: Callable[[Column], Column]) -> Column:
        """The entries of a sorted array whose key the one before or after has too."""
        entries = F.col(column)
        same = lambda x, i: F.coalesce(key(F.get(entries, i)) == key(x), F.lit(False))
        return F.filter(entries, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1)))

    runs = F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i: hashed(i).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    counted = counted.withColumn("_count_runs", F.when(n >= 3, F.sort_array(runs)))
    likely = repeated("_count_runs", lambda x: x.bitwiseAND(F.bitwise_not(low)))
    whole = lambda x: F.struct(hashed(place(x).cast("int")).alias("hash"), place(x).alias("place"))
    counted = counted.withColumn("_count_runs", F.sort_array(F.transform(likely, whole)))
    counted = counted.withColumn("_count_places", F.sort_array(repeated("_count_runs", lambda x: x["hash"])["place"]))
    places = F.col("_count_places")
    covered = F.aggregate(
        F.transform(places, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - x, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return counted.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_dup_lines": (F.size("_count_lines") - F.size(F.array_distinct("_count_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
        }
    ).drop("_count_words", "_count_lines", "_count_bits", "_count_runs", "_count_places")


def clean_lines(docs: DataFrame, most_marks: float = 0.05, most_lost: float = 0.5) -> DataFrame:
    """``docs(text, ...)`` without bad lines, and with ``lost`` and ``accepted``, which replace columns of those names.

    A line goes if more than ``most_marks`` of its characters are marks that
    sentences have few of, if it is nothing but a menu entry, or if it has a
    phrase of licences, notices or terms. ``lost`` is the share of characters
    that went; ``accepted`` tells whether that is at most ``most_lost``. A null
    text stays null, loses nothing and is accepted, as is an empty one.
    """
    bad = lambda line: (
        (F.regexp_count(line, F.lit(MARKS)) > most_marks * F.length(line)) | line.rlike(NAVIGATION) | line.rlike(BOILERPLATE)
    )
    kept = docs.withColumns(
        {"_count_before": F.length("text"), "text": F.array_join(F.filter(F.split("text", "\n"), lambda line: ~bad(line)), "\n")}
    )
    lost = F.coalesce(1 - F.length("text") / F.nullif(F.col("_count_before"), F.lit(0)), F.lit(0.0))
    return kept.withColumn("lost", lost).withColumn("accepted", F.col("lost") <= most_lost).drop("_count_before")
