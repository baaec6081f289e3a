-- requires: labelled_panel
SELECT zone_id, time, label FROM labelled_panel
