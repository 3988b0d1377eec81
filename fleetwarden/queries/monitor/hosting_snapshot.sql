SELECT coalesce(d.server, h.server) AS server, coalesce(id, h.dom_id) AS dom_id, name, asp_dot_net,
       CASE WHEN id IS NULL THEN 'NO_DOMAIN' WHEN h.dom_id IS NULL THEN 'NO_HOSTING'
            ELSE 'BOTH' END AS link
FROM panel_domains d FULL JOIN panel_hosting h ON h.server = d.server AND h.dom_id = id
