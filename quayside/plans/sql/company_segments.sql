-- uses: bank_segments, segment_labels
SELECT orgnr, segment_labels.* FROM bank_segments JOIN segment_labels USING (is_dnb, is_other_bank)
