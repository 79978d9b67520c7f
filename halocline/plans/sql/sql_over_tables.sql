SELECT project_name, count(*) AS floats,
       sum((SELECT count(*) FROM profiles p WHERE p.platform_number = f.platform_number))::BIGINT AS profile_count,
       sum((SELECT count(*) FROM levels l WHERE l.platform_number = f.platform_number))::BIGINT AS level_count,
       max((SELECT max(pres) FROM levels l WHERE l.platform_number = f.platform_number)) AS deepest_pres
FROM float_meta f GROUP BY project_name
