"""Named company-registry jobs, each with SQL (DuckDB JSON functions) that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import registry
from hourbook.sources.tables import Tables

# Paths projected by the path-walk job: start of the first SIRENE period, RNE share
# capital, and the last name of the second RNE officer.
DEFAULT_PATHS = {
    "p1": "uniteLegale/periodesUniteLegale/0/dateDebut",
    "p2": "formality/content/personneMorale/identite/description/montantCapital",
    "p3": "formality/content/personneMorale/composition/pouvoirs/1/individu/descriptionPersonne/nom",
}


def sirene_company_profiles(spark: SparkSession, location: str) -> DataFrame:
    return registry.sirene_company_profiles(Tables(spark, location).registry_docs)[0]


def rne_company_facts(spark: SparkSession, location: str) -> DataFrame:
    return registry.rne_company_facts(Tables(spark, location).registry_docs)[0]


def enrich_clients(t: Tables) -> DataFrame:
    profiles, _ = registry.sirene_company_profiles(t.registry_docs)
    facts, _ = registry.rne_company_facts(t.registry_docs)
    return registry.enrich_clients_from_registry(t.firm_clients, profiles, facts)


def enrich_clients_from_registry(spark: SparkSession, location: str) -> DataFrame:
    return enrich_clients(Tables(spark, location))


def client_registry_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return registry.client_registry_mismatch(enrich_clients(Tables(spark, location)))


def extract_json_paths(spark: SparkSession, location: str, paths: dict | None = None) -> DataFrame:
    return registry.extract_json_paths(Tables(spark, location).registry_docs, paths or DEFAULT_PATHS)


_PROFILE_FIELDS = [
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

SIRENE_PROFILES_SQL = """
valid AS (
  SELECT doc_id, siren, fetched_at, CAST(body AS JSON) AS j FROM registry_docs
  WHERE kind = 'sirene' AND json_valid(body) AND json_type(body, '$.uniteLegale') = 'OBJECT'),
per AS (
  SELECT *, list_filter(
      CAST(CASE WHEN json_type(j, '$.uniteLegale.periodesUniteLegale') = 'ARRAY'
                THEN json_extract(j, '$.uniteLegale.periodesUniteLegale') END AS JSON[]),
      lambda p: json_type(p, '$.dateFinPeriodeUniteLegale') IS NULL
        OR json_type(p, '$.dateFinPeriodeUniteLegale') = 'NULL')[1] AS period
  FROM valid),
profiles AS (
  SELECT siren, doc_id, fetched_at, period IS NOT NULL AS has_period, """ + ",\n    ".join(
    f"CASE WHEN json_type(period, '$.{key}') IS NOT NULL THEN json_extract_string(period, '$.{key}') "
    f"ELSE json_extract_string(j, '$.uniteLegale.{key}') END AS {name}"
    for name, key in _PROFILE_FIELDS
) + """
  FROM per)
"""

SIRENE_COMPANY_PROFILES_SQL = "WITH " + SIRENE_PROFILES_SQL + """
SELECT * FROM profiles
QUALIFY row_number() OVER (PARTITION BY siren ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

RNE_FACTS_SQL = """
rne AS (
  SELECT doc_id, siren, fetched_at, CAST(body AS JSON) AS j FROM registry_docs
  WHERE kind = 'rne' AND json_valid(body) AND json_type(body, '$.formality') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY siren ORDER BY fetched_at DESC, doc_id DESC) = 1),
a AS (
  SELECT *,
    nullif(json_extract_string(j, '$.formality.content.personneMorale.adresseEntreprise.adresse.' || k), '')
      AS v, k
  FROM rne, (VALUES ('numVoie'), ('typeVoie'), ('voie'), ('codePostal'), ('commune'),
                    ('complementLocalisation'), ('pays')) t(k)),
parts AS (
  SELECT doc_id,
    nullif(concat_ws(' ', max(v) FILTER (WHERE k = 'numVoie'), max(v) FILTER (WHERE k = 'typeVoie'),
                     max(v) FILTER (WHERE k = 'voie')), '') AS street,
    nullif(concat_ws(' ', max(v) FILTER (WHERE k = 'codePostal'),
                     max(v) FILTER (WHERE k = 'commune')), '') AS town,
    max(v) FILTER (WHERE k = 'complementLocalisation') AS extra,
    max(v) FILTER (WHERE k = 'pays') AS country
  FROM a GROUP BY doc_id),
facts AS (
  SELECT r.siren, r.doc_id, r.fetched_at,
    concat_ws(', ', p.street, p.town, p.extra, p.country) AS address,
    CASE WHEN json_type(r.j, '$.formality.content.personneMorale.composition.pouvoirs[0].individu.descriptionPersonne') IS NOT NULL
      THEN concat_ws(' ',
        nullif(json_extract_string(r.j, '$.formality.content.personneMorale.composition.pouvoirs[0].individu.descriptionPersonne.nom'), ''),
        nullif(json_extract_string(r.j, '$.formality.content.personneMorale.composition.pouvoirs[0].individu.descriptionPersonne.prenoms[0]'), ''))
      ELSE '' END AS director,
    TRY_CAST(json_extract_string(r.j, '$.formality.content.personneMorale.identite.description.montantCapital') AS DECIMAL(18,2)) AS capital,
    json_extract_string(r.j, '$.formality.content.personneMorale.identite.description.sigle') AS acronym
  FROM rne r JOIN parts p USING (doc_id))
"""

RNE_COMPANY_FACTS_SQL = "WITH " + RNE_FACTS_SQL + """
SELECT * FROM facts
"""

ENRICH_CLIENTS_FROM_REGISTRY_SQL = "WITH " + SIRENE_PROFILES_SQL + ", " + RNE_FACTS_SQL + """,
latest AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY siren ORDER BY fetched_at DESC, doc_id DESC) = 1),
enriched AS (
  SELECT c.client_id, c.client_name, c.siren, l.denomination, l.status, l.code_ape,
    l.categorie_juridique, f.address, f.director, f.capital, f.acronym
  FROM firm_clients c LEFT JOIN latest l ON l.siren = c.siren LEFT JOIN facts f ON f.siren = c.siren
  WHERE c.siren IS NOT NULL)
SELECT * FROM enriched
"""

CLIENT_REGISTRY_MISMATCH_SQL = ENRICH_CLIENTS_FROM_REGISTRY_SQL.replace(
    "SELECT * FROM enriched",
    """SELECT * FROM (
  SELECT client_id, client_name, denomination,
    lower(upper(regexp_replace(client_name, '^\\s+|\\s+$', '', 'g')))
      <> lower(upper(regexp_replace(denomination, '^\\s+|\\s+$', '', 'g'))) AS name_differs,
    COALESCE(status = 'C', FALSE) AS ceased
  FROM enriched WHERE denomination IS NOT NULL)
WHERE name_differs OR ceased""",
)

REGISTRY_CHANGE_HISTORY_SQL = "WITH " + SIRENE_PROFILES_SQL + """
SELECT siren, doc_id, fetched_at, denomination, status, previous_denomination, previous_status
FROM (
  SELECT siren, doc_id, fetched_at, denomination, status,
    lag(denomination) OVER w AS previous_denomination, lag(status) OVER w AS previous_status,
    row_number() OVER w AS seq
  FROM profiles WINDOW w AS (PARTITION BY siren ORDER BY fetched_at, doc_id))
WHERE seq > 1 AND (denomination IS DISTINCT FROM previous_denomination
                   OR status IS DISTINCT FROM previous_status)
"""

_PATH_SQL = """CASE WHEN json_valid(body) AND json_type(body, '{p}') IS NOT NULL
                 AND json_type(body, '{p}') <> 'NULL'
            THEN CASE WHEN json_type(body, '{p}') = 'VARCHAR' THEN json_extract_string(body, '{p}')
                      ELSE CAST(json_extract(body, '{p}') AS VARCHAR) END END"""

EXTRACT_JSON_PATHS_SQL = """
SELECT doc_id,
  """ + _PATH_SQL.format(p="$.uniteLegale.periodesUniteLegale[0].dateDebut") + """ AS p1,
  """ + _PATH_SQL.format(p="$.formality.content.personneMorale.identite.description.montantCapital") + """ AS p2,
  """ + _PATH_SQL.format(
    p="$.formality.content.personneMorale.composition.pouvoirs[1].individu.descriptionPersonne.nom"
) + """ AS p3
FROM registry_docs
"""
