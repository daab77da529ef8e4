SELECT * EXCLUDE (resolution) FROM fetches WHERE resolution = '1d' AND metric = 'error_rate'
