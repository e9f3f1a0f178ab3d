"""Declared schemas of the raw extracts.

Ids are read as stored: work, project and source ids are strings; grant numbers are longs in
one id space (``grant_id``, ``original_grant``, ``project_number``, ``corda_id``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OA_LOCATION = _struct(("repository_institution", S), ("is_best", B), ("host_type", S),
                      ("url", S))

EXTRACTS: dict[str, T.StructType] = {
    "grants": _struct(("grant_id", L), ("acronym", S), ("title", S), ("programme", S),
                      ("reference_evaluation_domain", S), ("reference_evaluation_panel", S),
                      ("reference_evaluation_panel_title", S), ("original_grant", L)),
    "funder_project": _struct(("project_number", L), ("topic_unique_programme_part_descr", S),
                              ("participant_org", S), ("participant_role", S)),
    "graph_project": _struct(("oaire_project_id", S), ("acronym", S), ("corda_id", L),
                             ("funding_stream", S), ("startdate", T.DateType())),
    "result": _struct(("oaire_result_id", S), ("oaire_result_type", S), ("title", S),
                      ("date_of_acceptance", T.DateType()), ("language", S)),
    "result_project": _struct(("oaire_result_id", S), ("oaire_project_id", S),
                              ("oaire_datasrc_id", S), ("provenance", S)),
    "result_urls": _struct(("oaire_result_id", S), ("oaire_url", S), ("data_source_id", S),
                           ("collected_at", T.TimestampNTZType())),
    "result_pids": _struct(("oaire_result_id", S), ("pid_type", S), ("pid", S)),
    "final_pubs": _struct(("oaire_id", S), ("doi", S), ("open_access", I),
                          ("green_oa_any_version", I), ("green_oa", I),
                          ("best_openaire_guidelines_score", D)),
    "oa_snapshot": _struct(("doi", S), ("oa_locations", T.ArrayType(OA_LOCATION)),
                           ("has_repository_copy", B), ("journal_is_in_doaj", B),
                           ("journal_is_oa", B), ("genre", S)),
    "datasources": _struct(("id", S), ("originalId", T.ArrayType(S)), ("officialname", S),
                           ("datasourcetype", _struct(("value", S))),
                           ("openairecompatibility", S), ("subjects", T.ArrayType(S)),
                           ("certificates", S)),
    "registry": _struct(("opendoar_uri", S), ("repo_name", S), ("organisation_name", S),
                        ("repo_url", S), ("repo_type", S),
                        ("content_type", T.ArrayType(T.ArrayType(S))),
                        ("policies_info", T.ArrayType(_struct(("policy_url", S)))),
                        ("openairecompatibility", S), ("originalId", S), ("oai_url", S)),
    "funder_datasets": _struct(("dataset_id", S), ("project_number", L), ("sourceurl", S)),
    "source_profiles": _struct(("id", S), ("name", S), ("subjects", T.ArrayType(S))),
}

# Column names of the funder's grant workbook, in sheet order, and the names used inside.
# The space before "_PANEL" is part of the original header.
WORKBOOK_HEADERS = [
    ("PROPOSAL_ID", "grant_id"),
    ("PROPOSAL_ACRONYM", "acronym"),
    ("PROPOSAL_TITLE", "title"),
    ("PROGRAMME", "programme"),
    ("REFERENCE_EVALUATION_DOMAIN", "reference_evaluation_domain"),
    ("REFERENCE_EVALUATION_PANEL", "reference_evaluation_panel"),
    ("REFERENCE_EVALUATION _PANEL TITLES", "reference_evaluation_panel_title"),
    ("ORIGINAL GRANT (FOR PROOF OF CONCEPT (POC))", "original_grant"),
]
