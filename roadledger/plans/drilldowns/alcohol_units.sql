SELECT crash_id, unit_nbr, contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id
FROM units
WHERE list_has_any(
  [contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
  ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']
)
