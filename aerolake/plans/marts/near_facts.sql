-- uses: facts, catchment_positions
SELECT * FROM facts JOIN catchment_positions USING (latitude, longitude) WHERE boxed
