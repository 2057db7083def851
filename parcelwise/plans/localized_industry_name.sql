-- Industries with the English text of their JSON name.
SELECT id, name, json_extract_string(CASE WHEN json_valid(name) THEN name END, '$.en_US') AS industry
FROM code_labels WHERE code_table = 'res_partner_industry'
