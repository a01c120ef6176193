-- Once the whole schedule has arrived, the stored guide is the batch result.
-- uses: guide_publish
SELECT * FROM guide_publish
