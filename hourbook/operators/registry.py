"""Company-registry replies (SIRENE legal units, RNE formalities) -> flat company facts.

Saved replies are JSON text. Each body is parsed once into Spark's VARIANT type
and every field is read with a typed path lookup, all on the JVM: no Python per
document and no schema to maintain for deeply nested, sparsely filled replies.
A reply that does not parse, or lacks its root object, is set aside with a
reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import fold_case, strip_outer_space
from hourbook.functions.lookups import latest_per_key

SIRENE_ROOT = "uniteLegale"
RNE_ROOT = "formality"
PERIODS = "periodesUniteLegale"
PERIOD_END_KEY = "dateFinPeriodeUniteLegale"

# Profile column -> registry key (read from the current period when it has the key, else from the unit).
SIRENE_FIELDS = [
    ("denomination", "denominationUniteLegale"),
    ("code_ape", "activitePrincipaleUniteLegale"),
    ("activite_principale", "activitePrincipaleUniteLegale"),
    ("date_creation", "dateCreationUniteLegale"),
    ("status", "etatAdministratifUniteLegale"),
    ("date_debut", "dateDebut"),
    ("date_fin", "dateFin"),
    ("categorie_juridique", "categorieJuridiqueUniteLegale"),
    ("nic_siege", "nicSiegeUniteLegale"),
    ("economie_sociale_solidaire", "economieSocialeSolidaireUniteLegale"),
]

PROFILE_COLUMNS = ["siren", "doc_id", "fetched_at", "has_period"] + [name for name, _ in SIRENE_FIELDS]


def _key(name: str) -> str:
    return "['" + name.replace("'", "\\'") + "']"


def node(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` (SQL null when absent or on the wrong container)."""
    return F.try_variant_get(doc, path, "variant")


def text_at(doc: Column, path: str) -> Column:
    """The value at ``path`` as text; null when absent or JSON null."""
    return F.try_variant_get(doc, path, "string")


def has_key(doc: Column, key: str) -> Column:
    """True when the object ``doc`` has ``key``, even with a null value."""
    return node(doc, "$" + _key(key)).isNotNull()


def parse_replies(docs: DataFrame, kind: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Replies of one kind -> (valid rows with a parsed ``doc``, malformed rows with a reason)."""
    parsed = docs.where(F.col("kind") == kind).select(
        "doc_id", "siren", "fetched_at", F.try_parse_json("body").alias("doc")
    )
    root_type = F.schema_of_variant(node(F.col("doc"), "$" + _key(root)))
    reason = F.when(F.col("doc").isNull(), F.lit("unparsable")).when(
        root_type.isNull() | ~root_type.startswith("OBJECT"), F.lit(f"no_{root}_object")
    )
    judged = parsed.withColumn("reason", reason)
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    malformed = judged.where(F.col("reason").isNotNull()).select(
        "doc_id", "siren", F.lit(kind).alias("kind"), "reason"
    )
    return valid, malformed


def current_period(unit: Column, end_key: str = PERIOD_END_KEY) -> Column:
    """First period, in array order, whose end key is absent or null (null when none)."""
    periods = F.try_variant_get(unit, "$" + _key(PERIODS), "array<variant>")
    open_periods = F.filter(
        periods,
        lambda p: node(p, "$" + _key(end_key)).isNull() | F.is_variant_null(node(p, "$" + _key(end_key))),
    )
    return F.get(open_periods, 0)


def sirene_profiles(valid: DataFrame, end_key: str = PERIOD_END_KEY) -> DataFrame:
    """One profile per valid SIRENE row: the legal unit overlaid by its current period.

    A key present in the period wins even when its value is null.
    """
    unit = node(F.col("doc"), "$" + _key(SIRENE_ROOT))
    with_period = valid.select("siren", "doc_id", "fetched_at", unit.alias("unit")).withColumn(
        "period", current_period(F.col("unit"), end_key)
    )
    fields = [
        F.when(has_key(F.col("period"), key), text_at(F.col("period"), "$" + _key(key)))
        .otherwise(text_at(F.col("unit"), "$" + _key(key)))
        .alias(name)
        for name, key in SIRENE_FIELDS
    ]
    return with_period.select(
        "siren", "doc_id", "fetched_at", F.col("period").isNotNull().alias("has_period"), *fields
    )


def latest_per_company(facts: DataFrame) -> DataFrame:
    """The row with the greatest (fetched_at, doc_id) per company; rows without a company go.

    ``facts`` holds the fields taken from each reply, so that documents are read once and never shuffled.
    """
    order = ["fetched_at", "doc_id"]
    values = [c for c in facts.columns if c not in ["siren", *order]]
    return latest_per_key(facts.where(F.col("siren").isNotNull()), ["siren"], order, values).select(*facts.columns)


def sirene_company_profiles(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest profile per company, malformed SIRENE replies)."""
    valid, malformed = parse_replies(docs, "sirene", SIRENE_ROOT)
    return latest_per_company(sirene_profiles(valid)).select(*PROFILE_COLUMNS), malformed


# ------------------------------------------------------------------- RNE

_P = "$" + _key("formality") + _key("content") + _key("personneMorale")
_ADDRESS = _P + _key("adresseEntreprise") + _key("adresse")


def _part(doc: Column, key: str) -> Column:
    return F.nullif(text_at(doc, _ADDRESS + _key(key)), F.lit(""))


def _joined(sep: str, *parts: Column) -> Column:
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def rne_address(doc: Column) -> Column:
    """``number type street, postcode town, complement, country``; empty parts skipped; '' when none."""
    street = _joined(" ", _part(doc, "numVoie"), _part(doc, "typeVoie"), _part(doc, "voie"))
    town = _joined(" ", _part(doc, "codePostal"), _part(doc, "commune"))
    return F.concat_ws(", ", street, town, _part(doc, "complementLocalisation"), _part(doc, "pays"))


def rne_director(doc: Column) -> Column:
    """Last name and first given name of the first officer when a person; '' otherwise."""
    person = _P + _key("composition") + _key("pouvoirs") + "[0]" + _key("individu") + _key("descriptionPersonne")
    last = F.nullif(text_at(doc, person + _key("nom")), F.lit(""))
    first = F.nullif(text_at(doc, person + _key("prenoms") + "[0]"), F.lit(""))
    return F.when(node(doc, person).isNotNull(), F.concat_ws(" ", last, first)).otherwise(F.lit(""))


def rne_facts(valid: DataFrame) -> DataFrame:
    doc = F.col("doc")
    description = _P + _key("identite") + _key("description")
    return valid.select(
        "siren",
        "doc_id",
        "fetched_at",
        rne_address(doc).alias("address"),
        rne_director(doc).alias("director"),
        F.try_variant_get(doc, description + _key("montantCapital"), "decimal(18,2)").alias("capital"),
        text_at(doc, description + _key("sigle")).alias("acronym"),
    )


def rne_company_facts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts from the latest valid RNE reply per company, malformed RNE replies)."""
    valid, malformed = parse_replies(docs, "rne", RNE_ROOT)
    return latest_per_company(rne_facts(valid)), malformed


# ------------------------------------------------------------ enrichment


def enrich_clients_from_registry(clients: DataFrame, profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """Registry facts attached to every client that has a SIREN (null when no reply)."""
    return (
        clients.where(F.col("siren").isNotNull())
        .select("client_id", "client_name", "siren")
        .join(profiles.select("siren", "denomination", "status", "code_ape", "categorie_juridique"), "siren", "left")
        .join(facts.select("siren", "address", "director", "capital", "acronym"), "siren", "left")
        .select(
            "client_id", "client_name", "siren", "denomination", "status", "code_ape", "categorie_juridique",
            "address", "director", "capital", "acronym",
        )
    )


def client_registry_mismatch(enriched: DataFrame) -> DataFrame:
    """Clients whose registered name differs from the firm's record, or whose unit is ceased."""
    differs = fold_case(strip_outer_space(F.col("client_name"))) != fold_case(strip_outer_space(F.col("denomination")))
    ceased = F.coalesce(F.col("status") == "C", F.lit(False))
    return (
        enriched.where(F.col("denomination").isNotNull())
        .select("client_id", "client_name", "denomination", differs.alias("name_differs"), ceased.alias("ceased"))
        .where(F.col("name_differs") | F.col("ceased"))
    )


# ------------------------------------------------------------ path walks


def json_path(segments: Sequence[str | int]) -> str | None:
    """A VARIANT path from key and index segments; None when an index is negative."""
    path = "$"
    for seg in segments:
        if isinstance(seg, int) or (isinstance(seg, str) and seg.lstrip("-").isdigit()):
            index = int(seg)
            if index < 0:
                return None
            path += f"[{index}]"
        else:
            path += _key(seg)
    return path


def value_at(
    doc: Column, segments: Sequence[str | int], default: Column | None = None, body: Column | None = None
) -> Column:
    """Text of the value at a key/index path: strings as they are, numbers and booleans as
    their JSON text, objects and arrays as compact JSON; the default when missing or null.

    Given the ``body`` that ``doc`` was parsed from, a number with a fraction or exponent keeps at least one decimal: 1.0 stays
    1.0, 1000.50 gives 1000.5 and 1e3 gives 1000.0. The parsed document alone no longer tells 1.0 from 1."""
    default = default if default is not None else F.lit(None).cast("string")
    path = json_path(segments)
    if path is None:
        return default
    found = node(doc, path)
    kind = F.schema_of_variant(found)
    as_text = F.when(kind == "STRING", F.try_variant_get(found, "$", "string"))
    if body is not None:
        is_fraction = kind.startswith("DECIMAL") | (kind == "DOUBLE")
        as_text = as_text.when(is_fraction, F.coalesce(F.get_json_object(body, path), F.to_json(found)))
    as_text = as_text.otherwise(F.to_json(found))
    return F.when(found.isNull() | F.is_variant_null(found), default).otherwise(as_text)


def extract_json_paths(docs: DataFrame, paths: dict[str, str], defaults: dict[str, str | None] | None = None) -> DataFrame:
    """One row per reply; one text column per ``name -> 'key/0/key'`` path, with safe defaults."""
    defaults = defaults or {}
    doc = F.try_parse_json("body")
    return docs.select(
        "doc_id",
        *[
            value_at(doc, path.split("/"), F.lit(defaults.get(name)).cast("string"), F.col("body")).alias(name)
            for name, path in paths.items()
        ],
    )
