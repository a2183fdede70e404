-- uses: bank_segments, segment_labels
SELECT orgnr, bank_segment, dnb_belop, other_belop, n_liens, other_bank_names
FROM bank_segments JOIN segment_labels USING (is_dnb, is_other_bank)
