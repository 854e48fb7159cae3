SELECT sub_id, mbr_nbr, sub_id || '   ' AS sub_id_padded, mbr_nbr || ' ' AS mbr_nbr_padded FROM member_coverages
