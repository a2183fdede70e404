SELECT * FROM (VALUES (0, 0, 'No bank lien'), (0, 1, 'Other bank'), (1, 0, 'DNB only'), (1, 1, 'DNB + other'))
    AS labels(is_dnb, is_other_bank, bank_segment)
