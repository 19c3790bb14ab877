-- uses: clean_exam_marks
SELECT roll_no, max(mark) FILTER (WHERE subject = 'Physics' AND exam = 'MST1') AS mst1_physics,
       max(mark) FILTER (WHERE subject = 'Physics' AND exam = 'MST2') AS mst2_physics,
       max(mark) FILTER (WHERE subject = 'Physics' AND exam = 'MST3') AS mst3_physics,
       max(mark) FILTER (WHERE subject = 'Biology' AND exam = 'MST1') AS mst1_biology,
       max(mark) FILTER (WHERE subject = 'Biology' AND exam = 'MST2') AS mst2_biology,
       max(mark) FILTER (WHERE subject = 'Biology' AND exam = 'MST3') AS mst3_biology,
       max(mark) FILTER (WHERE subject = 'Maths' AND exam = 'MST1') AS mst1_maths,
       max(mark) FILTER (WHERE subject = 'Maths' AND exam = 'MST2') AS mst2_maths,
       max(mark) FILTER (WHERE subject = 'Maths' AND exam = 'MST3') AS mst3_maths,
       max(mark) FILTER (WHERE subject = 'English' AND exam = 'MST1') AS mst1_english,
       max(mark) FILTER (WHERE subject = 'English' AND exam = 'MST2') AS mst2_english,
       max(mark) FILTER (WHERE subject = 'English' AND exam = 'MST3') AS mst3_english,
       max(mark) FILTER (WHERE subject = 'Chemistry' AND exam = 'MST1') AS mst1_chemistry,
       max(mark) FILTER (WHERE subject = 'Chemistry' AND exam = 'MST2') AS mst2_chemistry,
       max(mark) FILTER (WHERE subject = 'Chemistry' AND exam = 'MST3') AS mst3_chemistry,
       max(mark) FILTER (WHERE subject = 'Geography' AND exam = 'MST1') AS mst1_geography,
       max(mark) FILTER (WHERE subject = 'Geography' AND exam = 'MST2') AS mst2_geography,
       max(mark) FILTER (WHERE subject = 'Geography' AND exam = 'MST3') AS mst3_geography,
       max(mark) FILTER (WHERE subject = 'History' AND exam = 'MST1') AS mst1_history,
       max(mark) FILTER (WHERE subject = 'History' AND exam = 'MST2') AS mst2_history,
       max(mark) FILTER (WHERE subject = 'History' AND exam = 'MST3') AS mst3_history
FROM clean_exam_marks GROUP BY roll_no
