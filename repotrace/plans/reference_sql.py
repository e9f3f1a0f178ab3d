"""Reference SQL for the data products, written independently of the DataFrame code.

Each constant is a complete query for DuckDB over views named after the raw extracts. The
test suite runs these against the same Parquet files and compares the rows with the
DataFrame results, so a mistake has to be made twice, in two different languages, to pass.
"""

from __future__ import annotations

HOST = (r"nullif(regexp_extract(lower(regexp_replace({u}, '^\s+|\s+$', '', 'g')), "
        r"'^(?:[a-z][a-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#:]*)', 1), '')")


def host(u: str) -> str:
    return HOST.format(u=u)


def div(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE ({n})::DOUBLE / ({d}) END)"


CHAIN = f"""
funded_projects AS (
  SELECT * FROM graph_project WHERE contains(funding_stream, 'ERC')),
funder_erc AS (
  SELECT * FROM funder_project WHERE contains(topic_unique_programme_part_descr, 'ERC')),
fwu AS (
  SELECT DISTINCT rp.oaire_result_id, u.data_source_id, p.corda_id, u.oaire_url,
         {host('u.oaire_url')} AS domain, r.oaire_result_type
  FROM result_project rp
  JOIN funded_projects p ON rp.oaire_project_id = p.oaire_project_id
  JOIN result_urls u ON u.oaire_result_id = rp.oaire_result_id
  JOIN result r ON r.oaire_result_id = rp.oaire_result_id),
fpids AS (
  SELECT DISTINCT rp.oaire_result_id, rp.oaire_project_id, rp.oaire_datasrc_id, p.corda_id,
         p.funding_stream, x.pid_type, x.pid, r.oaire_result_type
  FROM result_project rp
  JOIN funded_projects p ON rp.oaire_project_id = p.oaire_project_id
  JOIN result_pids x ON x.oaire_result_id = rp.oaire_result_id
  JOIN result r ON r.oaire_result_id = rp.oaire_result_id),
fdois AS (
  SELECT DISTINCT oaire_result_id, pid AS doi, oaire_result_type FROM fpids
  WHERE pid_type = 'Digital Object Identifier'),
ws AS (
  SELECT DISTINCT f.oaire_result_id, f.data_source_id, f.corda_id, f.domain, f.oaire_result_type,
         d.originalId, d.officialname, d.datasourcetype.value AS datasourcetype,
         d.openairecompatibility, d.subjects, d.certificates
  FROM fwu f LEFT JOIN datasources d ON d.id = '10|' || f.data_source_id),
rl AS (
  SELECT DISTINCT data_source_id,
         replace(oid, 'opendoar____::', 'https://v2.sherpa.ac.uk/id/repository/') AS opendoar_link
  FROM (SELECT data_source_id, unnest(originalId) AS oid FROM ws
        WHERE contains(data_source_id, 'opendoar')) t
  WHERE contains(oid, 'opendoar')),
subj AS (
  SELECT DISTINCT data_source_id, s AS subjects
  FROM (SELECT data_source_id, unnest(subjects) AS s FROM ws
        WHERE datasourcetype ILIKE '%repository%') t),
fp AS (
  SELECT DISTINCT oaire_id, open_access, green_oa_any_version, green_oa,
         best_openaire_guidelines_score FROM final_pubs),
facts AS (
  SELECT DISTINCT w.oaire_result_id, w.data_source_id, w.corda_id, w.domain, w.oaire_result_type,
         w.officialname, w.datasourcetype, w.openairecompatibility, w.certificates,
         l.opendoar_link, (fp.oaire_id IS NOT NULL) AS peer_reviewed, fp.open_access,
         fp.green_oa_any_version, fp.green_oa, fp.best_openaire_guidelines_score
  FROM ws w LEFT JOIN rl l ON l.data_source_id = w.data_source_id
  LEFT JOIN fp ON fp.oaire_id = w.oaire_result_id),
repo AS (SELECT * FROM facts WHERE datasourcetype ILIKE '%repository%'),
tidy AS (
  SELECT g.grant_id, g.acronym, g.title, g.programme, g.reference_evaluation_domain,
         coalesce(g.reference_evaluation_panel, p.reference_evaluation_panel)
           AS reference_evaluation_panel,
         g.reference_evaluation_panel_title, g.original_grant,
         g.reference_evaluation_panel AS reference_evaluation_panel_orig
  FROM grants g LEFT JOIN grants p ON p.grant_id = g.original_grant),
pairs AS (
  SELECT DISTINCT reference_evaluation_panel, reference_evaluation_panel_title
  FROM grants WHERE programme = 'H2020'),
cohort AS (
  SELECT t.grant_id, t.acronym, t.title, t.programme, t.reference_evaluation_domain,
         t.reference_evaluation_panel, t.original_grant, t.reference_evaluation_panel_orig,
         pr.reference_evaluation_panel_title
  FROM tidy t LEFT JOIN pairs pr
    ON pr.reference_evaluation_panel IS NOT DISTINCT FROM t.reference_evaluation_panel
  WHERE t.programme = 'H2020'),
ncohort AS (SELECT count(DISTINCT grant_id) AS n FROM cohort),
known AS (SELECT * FROM repo WHERE officialname <> 'Unknown Repository'),
pd AS (
  SELECT k.oaire_result_id, k.data_source_id, k.corda_id, k.domain, k.oaire_result_type,
         replace(k.officialname, 'ZENODO', 'Zenodo') AS officialname, k.datasourcetype,
         k.openairecompatibility, k.certificates, k.opendoar_link, k.peer_reviewed,
         k.open_access, k.green_oa_any_version, k.green_oa, k.best_openaire_guidelines_score,
         c.grant_id, c.acronym, c.title, c.programme, c.reference_evaluation_domain,
         c.reference_evaluation_panel, c.original_grant, c.reference_evaluation_panel_orig,
         c.reference_evaluation_panel_title
  FROM known k JOIN cohort c ON k.corda_id = c.grant_id),
cd AS (
  SELECT k.oaire_result_id, replace(k.officialname, 'ZENODO', 'Zenodo') AS officialname,
         k.data_source_id, c.grant_id, c.reference_evaluation_panel
  FROM repo k JOIN cohort c ON k.corda_id = c.grant_id),
by_panel AS (
  SELECT reference_evaluation_panel, reference_evaluation_panel_title,
         count(DISTINCT grant_id) AS projects
  FROM cohort GROUP BY reference_evaluation_panel, reference_evaluation_panel_title),
by_domain AS (
  SELECT reference_evaluation_domain, count(DISTINCT grant_id) AS projects
  FROM cohort GROUP BY reference_evaluation_domain),
rwp AS (
  SELECT a.reference_evaluation_panel, a.officialname, a.oaire_result_type,
         a.openairecompatibility, a.opendoar_link, a.data_source_id, a.works,
         a.projects_with_repo_works, b.reference_evaluation_panel_title, b.projects,
         {div('a.projects_with_repo_works', 'b.projects')} AS prop
  FROM (SELECT reference_evaluation_panel, officialname, oaire_result_type,
               openairecompatibility, opendoar_link, data_source_id,
               count(DISTINCT oaire_result_id) AS works,
               count(DISTINCT grant_id) AS projects_with_repo_works
        FROM pd GROUP BY ALL) a
  JOIN by_panel b ON a.reference_evaluation_panel IS NOT DISTINCT FROM b.reference_evaluation_panel),
pw AS (
  SELECT a.reference_evaluation_panel, a.oaire_result_type, a.works,
         a.projects_with_repo_works, b.reference_evaluation_panel_title, b.projects
  FROM (SELECT reference_evaluation_panel, oaire_result_type,
               count(DISTINCT oaire_result_id) AS works,
               count(DISTINCT grant_id) AS projects_with_repo_works
        FROM pd GROUP BY ALL) a
  JOIN by_panel b ON a.reference_evaluation_panel IS NOT DISTINCT FROM b.reference_evaluation_panel),
usage AS (
  SELECT regexp_replace(r.reference_evaluation_panel, '_REF$', '') AS reference_evaluation_panel,
         CASE WHEN r.reference_evaluation_panel IS NULL AND r.reference_evaluation_panel_title IS NULL
              THEN 'No panel info'
              ELSE coalesce(regexp_replace(r.reference_evaluation_panel, '_REF$', ''), 'NA') || ': '
                   || coalesce(r.reference_evaluation_panel_title, 'NA') END AS label,
         r.officialname, r.data_source_id, r.oaire_result_type, r.openairecompatibility, r.works,
         {div('r.works', 's.works')} AS works_prop, r.projects_with_repo_works, r.projects,
         {div('r.projects_with_repo_works', 'r.projects')} AS projects_prop
  FROM rwp r
  LEFT JOIN (SELECT DISTINCT reference_evaluation_panel, oaire_result_type, works FROM pw) s
    ON s.reference_evaluation_panel IS NOT DISTINCT FROM r.reference_evaluation_panel
   AND s.oaire_result_type IS NOT DISTINCT FROM r.oaire_result_type
  WHERE NOT (coalesce(r.officialname = 'Zenodo', false)
             AND coalesce(r.openairecompatibility = 'OpenAIRE Basic (DRIVER OA)', false))),
ranking AS (
  SELECT opendoar_link, n_projects,
         CAST(row_number() OVER (ORDER BY n_projects DESC, opendoar_link) AS INTEGER) AS my_rank
  FROM (SELECT opendoar_link, CAST(sum(projects_with_repo_works) AS BIGINT) AS n_projects
        FROM rwp WHERE opendoar_link IS NOT NULL GROUP BY opendoar_link
        ORDER BY n_projects DESC, opendoar_link LIMIT 52) t),
unknown_only AS (
  SELECT oaire_result_id, max(officialname) AS officialname
  FROM (SELECT DISTINCT oaire_result_id, officialname FROM cd) t
  GROUP BY oaire_result_id
  HAVING count(*) = 1 AND max(officialname) = 'Unknown Repository'),
dlinks AS (
  SELECT dataset_id AS id, sourceurl, project_number, {host('sourceurl')} AS domain
  FROM funder_datasets
  WHERE project_number IN (SELECT project_number FROM funder_erc)),
reconciliation AS (
  SELECT project_number,
         CASE WHEN project_number IN (SELECT corda_id FROM funded_projects WHERE corda_id IS NOT NULL)
              THEN 'matched' ELSE 'missing' END AS status
  FROM (SELECT DISTINCT project_number FROM funder_erc) t),
flat_types AS (
  SELECT opendoar_uri, unnest(inner_list) AS content_type
  FROM (SELECT opendoar_uri, unnest(content_type) AS inner_list FROM registry) t)
"""


def with_chain(final: str) -> str:
    """The shared CTEs, then either a final SELECT or (starting with a comma) more CTEs."""
    return "WITH " + CHAIN.strip() + "\n" + final.strip()


QUALIFYING = ("('OpenAIRE 3.0 (OA, funding)', 'OpenAIRE 2.0+ (DRIVER OA, EC funding)', "
              "'OpenAIRE 2.0 (EC funding)', 'OpenAIRE PubRepos v4.0', "
              "'OpenAIRE Data (funded, referenced datasets)')")

FUNDED_PROJECTS_SQL = with_chain("SELECT * FROM funded_projects")
FUNDER_ERC_PROJECTS_SQL = with_chain("SELECT * FROM funder_erc")
PROJECT_RECONCILIATION_SQL = with_chain("SELECT * FROM reconciliation")
DATASET_LINKS_SQL = with_chain("SELECT * FROM dlinks")
FUNDED_WORK_URLS_SQL = with_chain("SELECT * FROM fwu")
FUNDED_WORK_PIDS_SQL = with_chain("SELECT * FROM fpids")
FUNDED_WORK_DOIS_SQL = with_chain("SELECT * FROM fdois")
WORK_SOURCES_SQL = with_chain("SELECT * FROM ws")
SOURCE_SUBJECTS_SQL = with_chain("SELECT * FROM subj")
REGISTRY_LINKS_SQL = with_chain("SELECT * FROM rl")
DEPOSIT_FACTS_SQL = with_chain("SELECT * FROM facts")
REPOSITORY_DEPOSITS_SQL = with_chain("SELECT * FROM repo")
GRANTS_TIDY_SQL = with_chain("SELECT * FROM tidy")
COHORT_GRANTS_SQL = with_chain("SELECT * FROM cohort")
COHORT_COVERAGE_SQL = with_chain(f"""
SELECT n AS projects, w AS projects_with_repo_works, {div('w', 'n')} AS prop
FROM (SELECT (SELECT n FROM ncohort) AS n,
             (SELECT count(DISTINCT grant_id) FROM cohort
              WHERE grant_id IN (SELECT corda_id FROM known WHERE corda_id IS NOT NULL)) AS w) t""")
COVERAGE_BY_TYPE_SQL = with_chain(f"""
SELECT oaire_result_type, n, {div('n', '(SELECT n FROM ncohort)')} AS prop
FROM (SELECT oaire_result_type,
             count(DISTINCT corda_id) + max(CASE WHEN corda_id IS NULL THEN 1 ELSE 0 END) AS n
      FROM known GROUP BY oaire_result_type) t""")
PROJECTS_BY_DOMAIN_SQL = with_chain(f"""
SELECT reference_evaluation_domain, projects, {div('projects', '(SELECT n FROM ncohort)')} AS prop
FROM by_domain""")
PROJECTS_BY_PANEL_SQL = with_chain(f"""
SELECT reference_evaluation_panel, reference_evaluation_panel_title, projects,
       {div('projects', '(SELECT n FROM ncohort)')} AS prop
FROM by_panel""")
PANEL_DEPOSITS_SQL = with_chain("SELECT * FROM pd")
WORKS_BY_DOMAIN_SQL = with_chain(f"""
SELECT a.reference_evaluation_domain, a.works, a.projects_with_repo_works, b.projects,
       {div('a.projects_with_repo_works', 'b.projects')} AS prop
FROM (SELECT reference_evaluation_domain, count(DISTINCT oaire_result_id) AS works,
             count(DISTINCT grant_id) AS projects_with_repo_works
      FROM pd GROUP BY reference_evaluation_domain) a
JOIN by_domain b ON a.reference_evaluation_domain IS NOT DISTINCT FROM b.reference_evaluation_domain""")
REPO_WORKS_BY_PANEL_SQL = with_chain("SELECT * FROM rwp")
PANEL_WORKS_SQL = with_chain("SELECT * FROM pw")
TOP_REPOSITORIES_BY_DOMAIN_SQL = with_chain(f"""
SELECT panel_domain, officialname, articles, {div('articles', 'total')} AS prop,
       CAST(row_number() OVER (PARTITION BY panel_domain
                               ORDER BY articles DESC, officialname ASC NULLS LAST) AS INTEGER)
         AS position
FROM (SELECT *, rank() OVER (PARTITION BY panel_domain ORDER BY articles DESC) AS rk,
             sum(articles) OVER (PARTITION BY panel_domain) AS total
      FROM (SELECT reference_evaluation_domain AS panel_domain, officialname,
                   count(DISTINCT oaire_result_id) AS articles
            FROM pd WHERE oaire_result_type = 'publication'
              AND reference_evaluation_domain IS NOT NULL
            GROUP BY ALL) a) b
WHERE rk <= 5""")
UNKNOWN_ONLY_WORKS_SQL = with_chain("SELECT * FROM unknown_only")
USAGE_TABLE_SQL = with_chain("SELECT * FROM usage")
PANEL_LABELS_SQL = with_chain("SELECT label, count(*) AS n FROM usage GROUP BY label")


def _pct(x: str) -> str:
    s = f"(printf('%.1f', round_even({x} * 100, 1)) || '%')"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN length({s}) < 5 THEN lpad({s}, 5, ' ') ELSE {s} END)"


BROWSE_USAGE_SQL = with_chain(f"""
SELECT CAST(position AS INTEGER) AS position, officialname, openairecompatibility,
       format('{{:,}}', works) AS works, {_pct('works_prop')} AS works_prop,
       format('{{:,}}', projects_with_repo_works) AS projects_with_repo_works,
       {_pct('projects_prop')} AS projects_prop,
       'https://explore.openaire.eu/search/dataprovider?datasourceId=' || data_source_id AS link,
       total_rows
FROM (SELECT *, row_number() OVER (ORDER BY works DESC NULLS LAST, data_source_id ASC NULLS LAST,
                                   oaire_result_type ASC NULLS LAST,
                                   openairecompatibility ASC NULLS LAST) AS position,
             count(*) OVER () AS total_rows
      FROM usage WHERE label = (SELECT min(label) FROM usage)) t
WHERE position <= 10""")
CONTENT_TYPE_COUNTS_SQL = with_chain(
    "SELECT content_type, count(*) AS n FROM flat_types GROUP BY content_type")
CONTENT_CLASSES_SQL = with_chain("""
SELECT opendoar_uri, CASE WHEN count(DISTINCT cls) > 1 THEN 'All' ELSE min(cls) END
         AS content_type_classified
FROM (SELECT opendoar_uri,
             CASE WHEN content_type = 'datasets' THEN 'Data'
                  WHEN content_type = 'software' THEN 'Software' ELSE 'Literature' END AS cls
      FROM flat_types
      WHERE content_type IS NOT NULL
        AND content_type NOT IN ('patents', 'theses_and_dissertations', 'bibliographic_references',
                                 'other_special_item_types', 'learning_objects')) t
GROUP BY opendoar_uri""")
POLICY_SUMMARY_SQL = with_chain("""
SELECT opendoar_uri, true AS has_policy,
       string_agg(coalesce(url, 'NA'), '|' ORDER BY first_pos) AS policy_urls
FROM (SELECT opendoar_uri, url, min(pos) AS first_pos
      FROM (SELECT opendoar_uri, policies_info[i].policy_url AS url, i AS pos
            FROM (SELECT opendoar_uri, policies_info,
                         generate_subscripts(policies_info, 1) AS i
                  FROM registry WHERE len(policies_info) >= 2) a) b
      GROUP BY opendoar_uri, url) c
GROUP BY opendoar_uri""")
COMPATIBILITY_COUNTS_SQL = with_chain(
    "SELECT openairecompatibility, count(*) AS n FROM registry GROUP BY openairecompatibility")
HARVESTING_FLAGS_SQL = with_chain("""
SELECT opendoar_uri, true AS machine_actionable, true AS standardized, true AS author,
       true AS description, true AS title, true AS date_of_publication, true AS venue
FROM registry WHERE oai_url IS NOT NULL AND trim(oai_url) <> ''""")
GUIDELINE_FLAGS_SQL = with_chain(f"""
SELECT opendoar_uri, f AS funder_and_funding_stream, f AS grant_information, f AS access_rights
FROM (SELECT opendoar_uri,
             CASE WHEN openairecompatibility IN {QUALIFYING} THEN true ELSE NULL END AS f
      FROM registry) t""")
PANEL_LISTS_SQL = with_chain("""
SELECT opendoar_link AS opendoar_uri,
       string_agg(code, '|' ORDER BY code) AS panels
FROM (SELECT opendoar_link, regexp_replace(reference_evaluation_panel, '_REF$', '') AS code
      FROM rwp WHERE opendoar_link IS NOT NULL AND reference_evaluation_panel IS NOT NULL) t
GROUP BY opendoar_link""")
REPOSITORY_RANKING_SQL = with_chain("SELECT * FROM ranking")
RANKED_LINKS_MISSING_REGISTRY_SQL = with_chain("""
SELECT opendoar_link, my_rank, n_projects FROM ranking
WHERE opendoar_link NOT IN (SELECT opendoar_uri FROM registry)""")
OA_LOCATION_COUNTS_SQL = with_chain("""
SELECT loc.repository_institution AS repository_institution, loc.is_best AS is_best,
       oaire_result_type, count(DISTINCT doi) AS articles
FROM (SELECT d.doi, d.oaire_result_type, unnest(s.oa_locations) AS loc
      FROM fdois d JOIN oa_snapshot s ON s.doi = lower(d.doi)) t
WHERE loc.repository_institution IS NOT NULL
GROUP BY ALL""")
DOI_SNAPSHOT_COVERAGE_SQL = with_chain("""
SELECT d.oaire_result_type, count(DISTINCT d.doi) AS dois,
       count(DISTINCT CASE WHEN s.doi IS NOT NULL THEN d.doi END) AS matched,
       count(DISTINCT CASE WHEN s.has_repository_copy THEN d.doi END) AS with_repository_copy
FROM fdois d LEFT JOIN oa_snapshot s ON s.doi = lower(d.doi)
GROUP BY d.oaire_result_type""")
GRANT_DEPOSIT_PROFILE_SQL = with_chain("""
SELECT g.grant_id, g.reference_evaluation_panel,
       CAST(coalesce(a.deposited_works, 0) AS BIGINT) AS deposited_works,
       CAST(coalesce(a.known_works, 0) AS BIGINT) AS known_works,
       CAST(coalesce(a.repositories, 0) AS BIGINT) AS repositories,
       CAST(coalesce(a.peer_reviewed_oa_works, 0) AS BIGINT) AS peer_reviewed_oa_works
FROM (SELECT DISTINCT grant_id, reference_evaluation_panel FROM cohort) g
LEFT JOIN (
  SELECT corda_id, count(DISTINCT oaire_result_id) AS deposited_works,
         count(DISTINCT CASE WHEN officialname <> 'Unknown Repository' THEN oaire_result_id END)
           AS known_works,
         count(DISTINCT CASE WHEN officialname <> 'Unknown Repository' THEN data_source_id END)
           AS repositories,
         count(DISTINCT CASE WHEN officialname <> 'Unknown Repository' AND peer_reviewed
                              AND open_access = 1 THEN oaire_result_id END)
           AS peer_reviewed_oa_works
  FROM repo GROUP BY corda_id) a ON a.corda_id = g.grant_id""")
OA_SHARE_BY_PANEL_SQL = with_chain(f"""
SELECT reference_evaluation_panel, works, oa_works, green_works, green_any_works,
       {div('oa_works', 'works')} AS oa_share, {div('green_works', 'works')} AS green_share
FROM (SELECT reference_evaluation_panel, count(DISTINCT oaire_result_id) AS works,
             count(DISTINCT CASE WHEN open_access = 1 THEN oaire_result_id END) AS oa_works,
             count(DISTINCT CASE WHEN green_oa = 1 THEN oaire_result_id END) AS green_works,
             count(DISTINCT CASE WHEN green_oa_any_version = 1 THEN oaire_result_id END)
               AS green_any_works
      FROM pd WHERE peer_reviewed GROUP BY reference_evaluation_panel) t""")
USAGE_BY_COMPATIBILITY_SQL = with_chain(f"""
SELECT openairecompatibility, coalesce(openairecompatibility IN {QUALIFYING}, false) AS qualifying,
       count(DISTINCT oaire_result_id) AS works, count(DISTINCT grant_id) AS projects_with_repo_works,
       count(DISTINCT data_source_id) AS repositories
FROM pd GROUP BY openairecompatibility""")
GRAPH_GAP_BY_PANEL_SQL = with_chain(f"""
SELECT reference_evaluation_panel, cohort, listed, missing, {div('missing', 'listed')} AS missing_share
FROM (SELECT reference_evaluation_panel, count(DISTINCT grant_id) AS cohort,
             count(DISTINCT CASE WHEN grant_id IN (SELECT project_number FROM funder_erc)
                                 THEN grant_id END) AS listed,
             count(DISTINCT CASE WHEN grant_id IN (SELECT project_number FROM reconciliation
                                                   WHERE status = 'missing')
                                 THEN grant_id END) AS missing
      FROM cohort GROUP BY reference_evaluation_panel) t""")
REGISTRY_COVERAGE_BY_PANEL_SQL = with_chain(f"""
SELECT reference_evaluation_panel, works, linked_works, {div('linked_works', 'works')} AS linked_share
FROM (SELECT reference_evaluation_panel, count(DISTINCT oaire_result_id) AS works,
             count(DISTINCT CASE WHEN opendoar_link IN (SELECT opendoar_uri FROM registry)
                                 THEN oaire_result_id END) AS linked_works
      FROM pd GROUP BY reference_evaluation_panel) t""")
DATASET_HOSTS_RANKING_SQL = with_chain("""
SELECT CAST(row_number() OVER (ORDER BY datasets DESC, domain) AS INTEGER) AS position,
       domain, datasets, projects
FROM (SELECT domain, count(DISTINCT id) AS datasets, count(DISTINCT project_number) AS projects
      FROM dlinks WHERE domain IS NOT NULL GROUP BY domain
      ORDER BY datasets DESC, domain LIMIT 20) t""")
SHARED_DOI_WORKS_SQL = with_chain("""
SELECT doi, count(*) AS works, list_sort(list(oaire_result_id)) AS work_ids
FROM (SELECT DISTINCT lower(trim(doi)) AS doi, oaire_result_id FROM fdois) t
GROUP BY doi HAVING count(*) >= 2""")
URL_HOSTS_SQL = with_chain(f"""
SELECT {host('oaire_url')} AS domain, count(*) AS rows, count(DISTINCT oaire_result_id) AS works
FROM result_urls GROUP BY 1""")
SOURCE_TYPE_COUNTS_SQL = with_chain("""
SELECT datasourcetype.value AS datasourcetype, count(*) AS n FROM datasources GROUP BY 1""")
REPOSITORY_SUBJECTS_BY_PANEL_SQL = with_chain("""
SELECT p.reference_evaluation_panel, s.subjects AS subject,
       count(DISTINCT p.oaire_result_id) AS works, count(DISTINCT p.data_source_id) AS repositories
FROM pd p JOIN subj s ON s.data_source_id = p.data_source_id
GROUP BY 1, 2""")
REPOSITORY_OA_PROFILE_SQL = with_chain("""
SELECT data_source_id, officialname, count(DISTINCT oaire_result_id) AS works,
       count(DISTINCT CASE WHEN peer_reviewed THEN oaire_result_id END) AS peer_reviewed_works,
       count(DISTINCT CASE WHEN peer_reviewed AND open_access = 1 THEN oaire_result_id END) AS oa_works,
       count(DISTINCT grant_id) AS grants
FROM pd GROUP BY data_source_id, officialname""")
UNKNOWN_REPOSITORY_SHARE_BY_PANEL_SQL = with_chain(f"""
SELECT reference_evaluation_panel, works, unknown_only, {div('unknown_only', 'works')} AS share
FROM (SELECT reference_evaluation_panel, count(DISTINCT oaire_result_id) AS works,
             count(DISTINCT CASE WHEN oaire_result_id IN (SELECT oaire_result_id FROM unknown_only)
                                 THEN oaire_result_id END) AS unknown_only
      FROM cd GROUP BY reference_evaluation_panel) t""")

# URL hosts of works held only by the unknown repository, with distinct and peer-reviewed works
UNKNOWN_REPOSITORY_HOSTS_SQL = with_chain("""
SELECT k.domain, count(DISTINCT k.oaire_result_id) AS works,
       count(DISTINCT CASE WHEN k.peer_reviewed THEN k.oaire_result_id END) AS peer_reviewed_works
FROM repo k JOIN cohort c ON k.corda_id = c.grant_id
WHERE k.oaire_result_id IN (SELECT oaire_result_id FROM unknown_only)
GROUP BY k.domain""")

# Programme works whose reduced title (lower case, non-alphanumeric runs as one space)
# another programme work also has, with the number of works sharing it
SHARED_TITLE_WORKS_SQL = with_chain(r"""
, titled AS (
  SELECT DISTINCT oaire_result_id, oaire_result_type, title_key FROM (
    SELECT oaire_result_id, oaire_result_type,
           nullif(trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')), '') AS title_key
    FROM result
    WHERE oaire_result_id IN (SELECT rp.oaire_result_id FROM result_project rp
                              JOIN funded_projects p ON rp.oaire_project_id = p.oaire_project_id)) t
  WHERE title_key IS NOT NULL)
SELECT t.title_key, t.oaire_result_id, t.oaire_result_type, s.works_with_title
FROM titled t JOIN (SELECT title_key, count(DISTINCT oaire_result_id) AS works_with_title
                    FROM titled GROUP BY title_key
                    HAVING count(DISTINCT oaire_result_id) >= 2) s
  ON t.title_key = s.title_key""")


def _validation(table: str, first: str) -> str:
    return f"""
SELECT '{table}' AS table_name, r.rule, r.violations
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {first} IS NULL) AS nulls,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows
      FROM {table}) s,
     (VALUES ('rows'), ('null_key'), ('repeated_row')) v(rule_name),
     LATERAL (SELECT v.rule_name AS rule,
                     CAST(CASE v.rule_name WHEN 'rows' THEN s.n WHEN 'null_key' THEN s.nulls
                          ELSE s.n - s.distinct_rows END AS BIGINT) AS violations) r"""


EXTRACT_VALIDATION_SQL = "\nUNION ALL\n".join(_validation(t, c) for t, c in [
    ("grants", "grant_id"), ("funder_project", "project_number"),
    ("graph_project", "oaire_project_id"), ("result", "oaire_result_id"),
    ("result_project", "oaire_result_id"), ("result_urls", "oaire_result_id"),
    ("result_pids", "oaire_result_id"), ("final_pubs", "oaire_id"), ("oa_snapshot", "doi"),
    ("datasources", "id"), ("registry", "opendoar_uri"), ("funder_datasets", "dataset_id")])

URL_STREAM_HOST_COUNTS_SQL = URL_HOSTS_SQL
URL_STREAM_DAILY_SOURCE_COUNTS_SQL = with_chain("""
SELECT data_source_id, CAST(collected_at AS DATE) AS day, count(*) AS rows,
       count(DISTINCT oaire_result_id) AS works
FROM result_urls GROUP BY 1, 2""")
URL_STREAM_DEDUP_SQL = with_chain("""
SELECT DISTINCT oaire_result_id, oaire_url, data_source_id, collected_at FROM result_urls""")
LINK_STREAM_GRANT_WORKS_SQL = with_chain("""
SELECT p.corda_id, count(DISTINCT rp.oaire_result_id) AS works
FROM result_project rp JOIN funded_projects p ON p.oaire_project_id = rp.oaire_project_id
WHERE p.corda_id IS NOT NULL
GROUP BY p.corda_id""")
DEPOSIT_MONTHLY_MERGE_SQL = FUNDED_WORK_URLS_SQL

GRANT_LINEAGE_PANEL_SQL = """
WITH RECURSIVE walk(start, cur, path, steps) AS (
  SELECT grant_id, grant_id, [grant_id], 0 FROM grants
  UNION ALL
  SELECT w.start, g.grant_id, list_append(w.path, g.grant_id), w.steps + 1
  FROM walk w
  JOIN grants c ON c.grant_id = w.cur
  JOIN grants g ON g.grant_id = c.original_grant
  WHERE NOT list_contains(w.path, g.grant_id))
SELECT w.start AS grant_id,
       arg_min(g.reference_evaluation_panel, w.steps)
         FILTER (WHERE g.reference_evaluation_panel IS NOT NULL) AS reference_evaluation_panel,
       CAST(min(w.steps) FILTER (WHERE g.reference_evaluation_panel IS NOT NULL) AS INTEGER)
         AS hops,
       arg_max(w.cur, w.steps) AS root_grant
FROM walk w JOIN grants g ON g.grant_id = w.cur
GROUP BY w.start"""

WORK_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT oaire_result_id AS w,
         coalesce(pid_type, '<none>') || ' ' || lower(trim(pid)) AS p
  FROM result_pids),
e AS (SELECT DISTINCT a.w AS src, b.w AS dst FROM m a JOIN m b ON a.p = b.p),
reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst)
SELECT src AS oaire_result_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src"""

GRANT_LINEAGE_DOMAIN_SQL = GRANT_LINEAGE_PANEL_SQL.replace(
    "g.reference_evaluation_panel", "g.reference_evaluation_domain").replace(
    "AS reference_evaluation_panel", "AS reference_evaluation_domain")

DEPOSITS_BY_YEAR_SQL = with_chain("""
SELECT year(r.date_of_acceptance) AS year, p.oaire_result_type,
       count(DISTINCT p.oaire_result_id) AS works, count(DISTINCT p.grant_id) AS projects_with_repo_works,
       count(DISTINCT p.data_source_id) AS repositories
FROM pd p LEFT JOIN result r ON r.oaire_result_id = p.oaire_result_id
GROUP BY 1, 2""")

_CATALOGUE_BODY = f'''
classes AS (
  SELECT opendoar_uri, CASE WHEN count(DISTINCT cls) > 1 THEN 'All' ELSE min(cls) END AS cls
  FROM (SELECT opendoar_uri,
               CASE WHEN content_type = 'datasets' THEN 'Data'
                    WHEN content_type = 'software' THEN 'Software' ELSE 'Literature' END AS cls
        FROM flat_types
        WHERE content_type IS NOT NULL
          AND content_type NOT IN ('patents', 'theses_and_dissertations',
                                   'bibliographic_references', 'other_special_item_types',
                                   'learning_objects')) t
  GROUP BY opendoar_uri),
policies AS (
  SELECT opendoar_uri, string_agg(coalesce(url, 'NA'), '|' ORDER BY first_pos) AS policy_urls
  FROM (SELECT opendoar_uri, url, min(pos) AS first_pos
        FROM (SELECT opendoar_uri, policies_info[i].policy_url AS url, i AS pos
              FROM (SELECT opendoar_uri, policies_info,
                           generate_subscripts(policies_info, 1) AS i
                    FROM registry WHERE len(policies_info) >= 2) a) b
        GROUP BY opendoar_uri, url) c
  GROUP BY opendoar_uri),
plists AS (
  SELECT opendoar_link AS opendoar_uri, string_agg(code, '|' ORDER BY code) AS panels
  FROM (SELECT opendoar_link, regexp_replace(reference_evaluation_panel, '_REF$', '') AS code
        FROM rwp WHERE opendoar_link IS NOT NULL AND reference_evaluation_panel IS NOT NULL) t
  GROUP BY opendoar_link),
catalogue AS (
  SELECT r.opendoar_uri, r.repo_name AS "Repository name",
         r.organisation_name AS "Organisation name", r.repo_url AS "URL", r.content_type,
         CAST(NULL AS VARCHAR) AS "Short name",
         CASE WHEN r.repo_type = 'institutional' THEN 'Institutional' END AS "Coverage",
         pl.panels AS "ERC panels", c.cls AS "Content type", true AS "Access to repository",
         CAST(NULL AS BOOLEAN) AS "Access to data upload", CAST(NULL AS VARCHAR) AS "Certification",
         CAST(NULL AS VARCHAR) AS "Date of last certification", CAST(NULL AS VARCHAR) AS "Source (URL)",
         CAST(NULL AS VARCHAR) AS "Community Endorsement",
         CAST(NULL AS VARCHAR) AS "Source of Community Endorsement",
         CAST(NULL AS VARCHAR) AS "Community URL",
         CASE WHEN p.opendoar_uri IS NOT NULL THEN true END AS "Policy",
         p.policy_urls AS "Policy URL",
         CASE WHEN r.openairecompatibility IN {QUALIFYING} THEN true END
           AS "Metadata contains ""access rights""",
         CAST(NULL AS BOOLEAN) AS "Metadata contains ""License""",
         CAST(NULL AS BOOLEAN) AS "PID Assignment",
         h.f AS "Machine-actionable", h.f AS "Standardized",
         CAST(NULL AS BOOLEAN) AS "Linked resources",
         CAST(NULL AS BOOLEAN) AS "CC0 or PD or equivalent Metadata",
         h.f AS "Author(s)", h.f AS "Description", h.f AS "Title", h.f AS "Date of publication",
         h.f AS "Venue of publication/deposit", CAST(NULL AS BOOLEAN) AS "Embargo",
         CASE WHEN r.openairecompatibility IN {QUALIFYING} THEN true END
           AS "Funder and Funding Stream",
         CASE WHEN r.openairecompatibility IN {QUALIFYING} THEN true END AS "Grant information",
         CAST(NULL AS VARCHAR) AS "Record PID", CAST(NULL AS VARCHAR) AS "Author(s) PID",
         CAST(NULL AS VARCHAR) AS "Organisation PID", CAST(NULL AS VARCHAR) AS "Grant PID",
         'robot' AS "Curator", 'Repo is listed in OpenDOAR: ' || r.opendoar_uri AS "Reason for inclusion",
         CAST(NULL AS VARCHAR) AS comments
  FROM registry r
  LEFT JOIN plists pl ON pl.opendoar_uri = r.opendoar_uri
  LEFT JOIN classes c ON c.opendoar_uri = r.opendoar_uri
  LEFT JOIN policies p ON p.opendoar_uri = r.opendoar_uri
  LEFT JOIN (SELECT opendoar_uri, true AS f FROM registry
             WHERE oai_url IS NOT NULL AND trim(oai_url) <> '') h ON h.opendoar_uri = r.opendoar_uri)
'''

REPOSITORY_CATALOGUE_SQL = with_chain(", " + _CATALOGUE_BODY.strip() + "\nSELECT * FROM catalogue")
CATALOGUE_TOP_SQL = with_chain(", " + _CATALOGUE_BODY.strip() + """
SELECT c.*, k.my_rank FROM catalogue c JOIN ranking k ON k.opendoar_link = c.opendoar_uri""")

REPOSITORY_OVERLAP_SQL = with_chain("""
    SELECT a.data_source_id AS source_a, b.data_source_id AS source_b, count(*) AS shared_works,
           any_value(a.works) AS works_a, any_value(b.works) AS works_b,
           count(*) / (any_value(a.works) + any_value(b.works) - count(*)) AS overlap
    FROM (SELECT *, count(*) OVER (PARTITION BY data_source_id) AS works
          FROM (SELECT DISTINCT data_source_id, oaire_result_id FROM pd)) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY data_source_id) AS works
          FROM (SELECT DISTINCT data_source_id, oaire_result_id FROM pd)) b
      ON a.oaire_result_id = b.oaire_result_id AND a.data_source_id < b.data_source_id
    GROUP BY ALL""")

USAGE_RELEASE_CHANGES_SQL = with_chain("""
    SELECT reference_evaluation_panel, data_source_id, oaire_result_type,
           count(DISTINCT oaire_result_id) FILTER (early) AS works_before,
           count(DISTINCT oaire_result_id) AS works_after,
           count(DISTINCT grant_id) FILTER (early) AS grants_before, count(DISTINCT grant_id) AS grants_after
    FROM (SELECT pd.*, EXISTS (FROM result_urls u WHERE u.oaire_result_id = pd.oaire_result_id
                               AND u.data_source_id = pd.data_source_id
                               AND u.collected_at < TIMESTAMP '2023-01-01') AS early FROM pd)
    GROUP BY 1, 2, 3""")

USAGE_ROLLUP_SQL = with_chain("""
    SELECT c.level, c.code, c.oaire_result_type, works, projects_with_repo_works, projects,
           projects_with_repo_works / projects AS prop
    FROM (SELECT CASE WHEN grouping(d) = 0 THEN 'domain' WHEN grouping(p) = 0 THEN 'panel' ELSE 'total' END AS level,
                 coalesce(d, p) AS code, t AS oaire_result_type, count(DISTINCT w) AS works,
                 count(DISTINCT g) AS projects_with_repo_works
          FROM (SELECT reference_evaluation_domain AS d, reference_evaluation_panel AS p, oaire_result_type AS t,
                       oaire_result_id AS w, grant_id AS g FROM pd)
          GROUP BY GROUPING SETS ((), (t), (d), (d, t), (p), (p, t))) c
    JOIN (SELECT CASE WHEN grouping(d) = 0 THEN 'domain' WHEN grouping(p) = 0 THEN 'panel' ELSE 'total' END AS level,
                 coalesce(d, p) AS code, count(DISTINCT g) AS projects
          FROM (SELECT reference_evaluation_domain AS d, reference_evaluation_panel AS p, grant_id AS g FROM cohort)
          GROUP BY GROUPING SETS ((), (d), (p))) n
      ON c.level = n.level AND c.code IS NOT DISTINCT FROM n.code""")

DATASET_SHARING_BY_PANEL_SQL = with_chain("""
    SELECT reference_evaluation_panel, count(*) AS grants, count(*) FILTER (r AND NOT d) AS reported_only,
           count(*) FILTER (d AND NOT r) AS deposited_only, count(*) FILTER (r AND d) AS both,
           count(*) FILTER (NOT r AND NOT d) AS neither
    FROM (SELECT DISTINCT reference_evaluation_panel, grant_id,
                 grant_id IN (SELECT project_number FROM funder_datasets WHERE project_number IS NOT NULL) AS r,
                 grant_id IN (SELECT grant_id FROM pd WHERE oaire_result_type = 'dataset') AS d FROM cohort)
    GROUP BY 1""")

ORGANISATION_DEPOSIT_PROFILE_SQL = with_chain("""
    SELECT participant_org, count(DISTINCT project_number) AS projects,
           count(DISTINCT k.corda_id) AS depositing_projects, count(DISTINCT k.oaire_result_id) AS works,
           count(DISTINCT k.corda_id) / count(DISTINCT project_number) AS deposit_share
    FROM funder_erc f LEFT JOIN known k ON f.project_number = k.corda_id GROUP BY 1""")

_ORPHANS = """SELECT '{t}.{c}' AS relation, count(*) AS rows, count(*) FILTER ({c} IS NULL) AS null_rows,
    count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT {c}) FILTER (orphan) AS orphan_ids
    FROM (SELECT {c}, {c} IS NOT NULL AND NOT EXISTS (FROM {target} WHERE {target}.{id} = {key}) AS orphan FROM {t})"""
ORPHAN_QUARANTINE_SQL = " UNION ALL ".join(_ORPHANS.format(t=t, c=c, key=key, target=target, id=i) for t, c, key, target, i in [
    ("result_project", "oaire_result_id", "result_project.oaire_result_id", "result", "oaire_result_id"),
    ("result_urls", "oaire_result_id", "result_urls.oaire_result_id", "result", "oaire_result_id"),
    ("result_pids", "oaire_result_id", "result_pids.oaire_result_id", "result", "oaire_result_id"),
    ("final_pubs", "oaire_id", "final_pubs.oaire_id", "result", "oaire_result_id"),
    ("result_project", "oaire_project_id", "result_project.oaire_project_id", "graph_project", "oaire_project_id"),
    ("result_project", "oaire_datasrc_id", "'10|' || result_project.oaire_datasrc_id", "datasources", "id"),
    ("result_urls", "data_source_id", "'10|' || result_urls.data_source_id", "datasources", "id"),
    ("funder_datasets", "project_number", "funder_datasets.project_number", "funder_project", "project_number")]
) + """ UNION ALL SELECT 'grants.original_grant', count(*), count(*) FILTER (original_grant IS NULL),
    count(*) FILTER (orphan), count(DISTINCT original_grant) FILTER (orphan)
    FROM (SELECT original_grant, original_grant NOT IN (SELECT grant_id FROM grants WHERE grant_id IS NOT NULL) AS orphan
          FROM grants)"""

REGISTRY_NAME_MATCH_SQL = """
WITH s AS (SELECT id, list_distinct(regexp_extract_all(lower(name), '[\\p{L}\\p{N}]+')) AS w FROM source_profiles
           WHERE name IS NOT NULL AND id NOT IN (SELECT id FROM datasources, unnest(originalId) AS o(x)
                                                 WHERE x LIKE '%opendoar%' AND id IS NOT NULL)),
     r AS (SELECT opendoar_uri, list_distinct(regexp_extract_all(lower(repo_name), '[\\p{L}\\p{N}]+')) AS w FROM registry)
SELECT DISTINCT id, opendoar_uri, similarity FROM (
    SELECT id, opendoar_uri, len(list_intersect(s.w, r.w)) AS shared,
           shared / (len(s.w) + len(r.w) - shared) AS similarity FROM s, r WHERE len(s.w) > 0 AND len(r.w) > 0)
WHERE similarity >= 0.7"""

SILENT_SOURCES_SQL = """
SELECT data_source_id, last_collected_at, CAST(date_diff('second', last_collected_at, now) // 86400 AS INT) AS silent_days
FROM (SELECT data_source_id, max(collected_at) AS last_collected_at FROM result_urls WHERE data_source_id IS NOT NULL
      GROUP BY 1), (SELECT max(collected_at) AS now FROM result_urls)
WHERE now - last_collected_at > INTERVAL 90 DAY"""
