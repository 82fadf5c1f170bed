WITH first_versions AS (
    SELECT batch_id, seq FROM article_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1
)
SELECT id, field, if(value_type = 'number', regexp_replace(value, '\.0$', ''), value) AS value
FROM article_leaves JOIN first_versions USING (batch_id, seq)
WHERE NOT list_has_any(paths, [
    'isHosted', 'bypassModal', 'storyline', 'metadata_editorsPick', 'thumbnail_originalWidth',
    'thumbnail_originalHeight', 'thumbnail_resolutions_0_width', 'thumbnail_resolutions_0_height',
    'thumbnail_resolutions_0_tag'])
QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY place DESC) = 1
