-- Once the whole schedule has arrived, the stored lanes are the batch result.
-- uses: lane_statistics
SELECT * FROM lane_statistics
