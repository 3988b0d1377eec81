-- The steps of each server, without their advice.
-- uses: infection_summary, dropper_files, distinct_entries
WITH listed AS (
    SELECT *, CASE level
               WHEN 'CRITICAL' THEN ['RESTORE_CONFIG', 'DELETE_DROPPER', 'REMOVE_PLUGIN',
                                     'ROTATE_SECRETS', 'INSPECT_FILES', 'CHECK_SEARCH_SPAM']
               WHEN 'WARNING' THEN ['INSTALL_PATCHED', 'REMOVE_MODULE', 'REMOVE_PLUGIN']
               WHEN 'INFO' THEN ['CHECK_VERSION'] ELSE ['NONE'] END AS actions
    FROM infection_summary JOIN fleet_servers USING (server)
), steps AS (
    SELECT *, unnest(actions) AS action, generate_subscripts(actions, 1)::INT AS step_no FROM listed
)
SELECT server, step_no, level, vhosts_root AS root,
       EXISTS (SELECT 1 FROM distinct_entries e
               WHERE e.server = s.server AND kind = 'dir' AND path = vhosts_root) AS root_listed,
       action,
       CASE WHEN action = 'NONE' THEN 0 WHEN level = 'WARNING' THEN n_with_backdoor
            WHEN action IN ('REMOVE_PLUGIN', 'CHECK_VERSION') THEN n_with_plugin
            WHEN action = 'DELETE_DROPPER'
                THEN (SELECT count(*) FROM dropper_files d WHERE d.server = s.server)
            ELSE n_compromised END AS n_sites
FROM steps s
