"""DuckDB SQL equivalents of the ``registry`` queries."""

_BEST_RUNS_CTE = """
winners AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS competitors,
           count(*) OVER (PARTITION BY job_id, test_accuracy) AS tied
    FROM training_runs WHERE isfinite(test_accuracy)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY test_accuracy DESC, started_at, run_id) = 1)
"""

_VERSION_CTES = f"""{_BEST_RUNS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY registry_name ORDER BY registered_at, job_id)::INT AS version
    FROM winners
    JOIN (SELECT job_id, greatest(max(started_at), max(ended_at)) AS registered_at FROM training_runs GROUP BY 1)
    USING (job_id)),
entered AS (
    SELECT *, CASE WHEN job_kind <> 'training' THEN coalesce(deploy_stage, 'Staging')
                   WHEN EXISTS (FROM numbered e WHERE e.registry_name = v.registry_name AND e.version < v.version
                                AND (e.job_kind = 'training' OR e.deploy_stage = 'Production')) THEN 'Staging'
                   ELSE 'Production' END AS first_stage
    FROM numbered v),
archived AS (
    SELECT *, (SELECT min(l.registered_at) FROM entered l
               WHERE v.first_stage = 'Staging' AND l.registry_name = v.registry_name AND l.version > v.version
                 AND l.job_kind = 'training' AND l.first_stage = 'Staging') AS archived_at
    FROM entered v),
versions AS (
    SELECT *, if(archived_at IS NULL, first_stage, 'Archived') AS current_stage,
           coalesce(archived_at, registered_at) AS updated_at
    FROM archived)
"""

_FINITE_FOLDS = "[x FOR x IN fold_accuracy IF isfinite(x)]"
_ROUNDED_ACCURACY = "round(try_cast(test_accuracy::VARCHAR AS DECIMAL(38, 24)), 4)"

BEST_RUN_PER_JOB = f"WITH {_BEST_RUNS_CTE} SELECT job_id, run_id, candidate, test_accuracy, competitors, tied FROM winners"

REGISTRY_STAGES = f"""
WITH {_VERSION_CTES}
SELECT registry_name, version, run_id, registered_at, first_stage, current_stage, updated_at FROM versions
"""

CANDIDATE_VERSIONS = """
SELECT registry_name, candidate, run_id, started_at, test_accuracy, (row_number() OVER w)::INT AS version,
       test_accuracy - lag(test_accuracy) OVER w AS accuracy_change
FROM training_runs WHERE isfinite(test_accuracy)
WINDOW w AS (PARTITION BY registry_name, candidate ORDER BY started_at, run_id)
"""

RESOLVE_SERVING_VERSIONS = f"""
WITH {_VERSION_CTES}
SELECT registry_name,
       max(version) FILTER (current_stage = 'Production') AS production_version,
       arg_max(run_id, version) FILTER (current_stage = 'Production') AS production_run_id,
       max(version) FILTER (current_stage = 'Staging') AS staging_version,
       arg_max(run_id, version) FILTER (current_stage = 'Staging') AS staging_run_id,
       CASE WHEN production_version IS NULL THEN 'unavailable'
            WHEN staging_version IS NULL THEN 'production_only' ELSE 'split' END AS routing
FROM (SELECT DISTINCT registry_name FROM training_runs) LEFT JOIN versions USING (registry_name) GROUP BY 1
"""

MODEL_CATALOG = f"""
WITH {_VERSION_CTES}
SELECT registry_name, version, current_stage, registered_at, updated_at, run_id,
       'runs:/' || run_id || '/model' AS source,
       'Auto-registered ' || candidate || ' with test accuracy ' || {_ROUNDED_ACCURACY} AS description,
       ([t FOR t IN tags IF t.k = 'model_name'])[1].v AS model_name, list_avg({_FINITE_FOLDS}) AS cv_mean, test_accuracy
FROM versions QUALIFY row_number() OVER (PARTITION BY registry_name ORDER BY version DESC) <= 1000
"""

CV_SUMMARY = f"""
SELECT run_id, candidate, coalesce(len(scores), 0)::INT AS folds, list_avg(scores) AS cv_mean,
       list_stddev_pop(scores) AS cv_std
FROM (SELECT *, {_FINITE_FOLDS} AS scores FROM training_runs)
"""

FORMAT_RUN_EXPORT = f"""
SELECT run_id, ({_ROUNDED_ACCURACY} * 100)::DECIMAL(18, 2) || '%' AS accuracy_text,
       concat_ws(' ', day(clock), months[month(clock)], strftime(clock, '%Y, %H:%M')) AS started_text,
       if(ended_at IS NULL, 'No', 'Yes') AS finished,
       if(length(note) > 50, note[:50] || '...', note) AS note_text
FROM (SELECT *, make_timestamp(epoch_us(started_at)) AS clock, ([t FOR t IN tags IF t.k = 'note'])[1].v AS note,
             string_split('janv. févr. mars avr. mai juin juil. août sept. oct. nov. déc.', ' ') AS months
      FROM training_runs)
"""
