SELECT *, findings = 0 AS passed FROM (VALUES
    ('dq_unique', (SELECT count(*) FROM dq_unique)),
    ('dq_not_null', (SELECT count(*) FROM dq_not_null WHERE NOT passed)),
    ('dq_relationships', (SELECT count(*) FROM dq_relationships)),
    ('dq_accepted_values', (SELECT count(*) FROM dq_accepted_values)),
    ('dq_non_negative', (SELECT count(*) FROM dq_non_negative)),
    ('dq_date_sequence', (SELECT count(*) FROM dq_date_sequence)),
    ('duplicate_invoices', (SELECT count(*) FROM duplicate_invoices)),
    ('parse_failures', (SELECT count(*) FROM parse_failures WHERE failed > 0)),
    ('unmapped_codes', (SELECT count(*) FROM unmapped_codes))
) checks(check_name, findings)
