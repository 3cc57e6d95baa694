"""Registry replies read from JSON-lines files feed the registry jobs unchanged."""

from __future__ import annotations

import os

from hourbook.operators import registry
from hourbook.sources.registry_files import scan_registry_lines


def test_scan_lines_then_profiles(spark, scratch_dir):
    # Made-up replies: two valid legal units and one truncated line.
    lines = [
        '{"uniteLegale": {"siren": "100000001", "periodesUniteLegale": [{"dateFin": null, '
        '"dateFinPeriodeUniteLegale": null, "denominationUniteLegale": "ALPHA"}]}}',
        '{"uniteLegale": {"siren": "100000002", "denominationUniteLegale": "BETA"}}',
        '{"uniteLegale": {"siren": "1000',
    ]
    folder = os.path.join(scratch_dir, "sirene")
    os.makedirs(folder)
    with open(os.path.join(folder, "replies.jsonl"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    docs = scan_registry_lines(spark, folder, "sirene")
    assert docs.columns == ["doc_id", "kind", "siren", "fetched_at", "body"]
    assert docs.count() == 3
    profiles, _ = registry.sirene_company_profiles(docs.where("siren IS NOT NULL"))
    got = {r.siren: (r.has_period, r.denomination) for r in profiles.collect()}
    assert got == {"100000001": (True, "ALPHA"), "100000002": (False, "BETA")}
    _, all_malformed = registry.sirene_company_profiles(docs)
    assert all_malformed.count() == 1
