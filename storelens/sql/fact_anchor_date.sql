SELECT anchor, window_90_start, window_year_start FROM anchor
