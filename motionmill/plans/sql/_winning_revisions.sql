-- The latest revision of each revised sample.
winners AS (
    FROM sample_revisions
    QUALIFY row_number() OVER (
        PARTITION BY recording_id, sample_idx ORDER BY revised_at DESC, revision_id DESC) = 1
)
